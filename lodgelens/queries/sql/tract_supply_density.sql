-- uses: silver_listings_enriched
WITH latest AS (
    FROM silver_listings_enriched
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY city)
)
SELECT city, tract_geoid, count(DISTINCT listing_id) AS listing_count,
       count(DISTINCT listing_id) FILTER (room_type = 'Entire home/apt') AS entire_homes,
       max(shapes.aland) AS aland,
       if(max(shapes.aland) > 0, listing_count * 1000000 / max(shapes.aland), NULL)
           AS listings_per_km2,
       max(median_income) AS median_income
FROM latest
JOIN city_sources USING (city)
JOIN tract_shapes AS shapes ON shapes.shape_set = city_sources.shape_set AND geoid = tract_geoid
WHERE listing_id IS NOT NULL
GROUP BY city, tract_geoid
