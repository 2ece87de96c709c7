-- uses: silver_listings_enriched
SELECT year(snapshot_date)::INTEGER AS year, month(snapshot_date)::INTEGER AS month,
       area_level, all_room_types,
       if(area_level = 'all', NULL, city) AS city,
       if(area_level = 'neighbourhood', neighbourhood_cleansed, NULL) AS neighbourhood_cleansed,
       if(all_room_types, NULL, room_type) AS room_type,
       count(*) AS row_count, count(DISTINCT listing_id) AS listing_count,
       count(DISTINCT host_id) AS host_count, avg(estimated_occupancy_l365d) AS avg_occupancy,
       avg(estimated_revenue_l365d) AS avg_revenue
FROM (
    SELECT *, unnest([true, false]) AS all_room_types
    FROM (SELECT *, unnest(['neighbourhood', 'city', 'all']) AS area_level
          FROM silver_listings_enriched)
)
GROUP BY ALL
