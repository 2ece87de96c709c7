-- uses: listings_clean
SELECT host_id, count(DISTINCT listing_id) AS host_listing_count, count(DISTINCT city) AS city_count,
       count(DISTINCT (city, neighbourhood_cleansed)) FILTER (neighbourhood_cleansed IS NOT NULL)
           AS neighbourhood_count,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
FROM listings_clean
WHERE host_id IS NOT NULL
GROUP BY host_id
