-- uses: typed_listings
SELECT raw.id, city, snapshot_date, raw.latitude, raw.longitude,
       CASE WHEN raw.latitude IS NULL OR raw.longitude IS NULL THEN 'missing'
            WHEN t.latitude IS NULL OR t.longitude IS NULL THEN 'malformed'
            WHEN abs(t.latitude) > 90 OR abs(t.longitude) > 180 THEN 'out_of_range' END AS reason
FROM typed_listings AS t
WHERE delivery_id IS NULL AND reason IS NOT NULL
