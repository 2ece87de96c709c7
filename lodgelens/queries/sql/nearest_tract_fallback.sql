-- uses: listings_clean, containing_shapes
WITH outside AS (
    SELECT city, shape_set, latitude, longitude, count(*) AS row_count
    FROM listings_clean
    JOIN city_sources USING (city)
    ANTI JOIN containing_shapes USING (shape_set, latitude, longitude)
    GROUP BY ALL
), distances AS (
    SELECT city, latitude, longitude, geoid,
           ((longitude - x1) * (x2 - x1) + (latitude - y1) * (y2 - y1))
               / nullif((x2 - x1) ^ 2 + (y2 - y1) ^ 2, 0) AS foot,
           least(greatest(foot, 0), 1) AS t,
           sqrt((longitude - x1 - t * (x2 - x1)) ^ 2 + (latitude - y1 - t * (y2 - y1)) ^ 2) AS gap
    FROM outside JOIN tract_edges USING (shape_set)
), nearest AS (
    SELECT city, latitude, longitude, min(geoid) AS tract_geoid,
           if(min(gap) < 1e-12, 0, min(gap)) AS distance_degrees
    FROM (FROM distances WHERE gap <= 0.005
          QUALIFY gap <= min(gap) OVER (PARTITION BY city, latitude, longitude) + 1e-12)
    GROUP BY ALL
)
SELECT * EXCLUDE (shape_set) FROM outside LEFT JOIN nearest USING (city, latitude, longitude)
