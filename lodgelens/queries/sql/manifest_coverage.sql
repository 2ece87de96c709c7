SELECT city, snapshot_date, count(loaded) AS loaded_rows,
       count(DISTINCT delivery_id) AS deliveries, count(file_id) AS files,
       CASE WHEN count(listed) = 0 THEN 'unlisted' WHEN loaded_rows > 0 THEN 'loaded'
            WHEN deliveries + files > 0 THEN 'waiting' ELSE 'missing' END AS status
FROM (
    SELECT city, snapshot_date, 1 AS listed FROM snapshot_manifest
    UNION ALL BY NAME SELECT city, snapshot_date, 1 AS loaded FROM listings_raw
    UNION ALL BY NAME SELECT city, snapshot_date, delivery_id FROM listing_deliveries
    UNION ALL BY NAME SELECT city, snapshot_date, file_id FROM listing_files
)
GROUP BY city, snapshot_date
