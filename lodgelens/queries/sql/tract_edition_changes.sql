-- uses: listings_clean, containing_shapes
WITH smallest AS (
    SELECT shape_set, latitude, longitude, min(tract_geoid) AS geoid
    FROM containing_shapes
    GROUP BY ALL
)
SELECT city, earlier.geoid AS prior_geoid, later.geoid AS tract_geoid, count(*) AS row_count,
       count(DISTINCT listing_id) AS listing_count,
       earlier.geoid IS DISTINCT FROM later.geoid AS changed
FROM listings_clean
JOIN city_sources USING (city)
LEFT JOIN smallest AS later USING (shape_set, latitude, longitude)
LEFT JOIN smallest AS earlier (prior_shape_set) USING (prior_shape_set, latitude, longitude)
GROUP BY ALL
