-- uses: listings_clean, tract_bounds
-- An edge meets the box if some stretch of it, from 0 to 1, is within the box on both axes.
WITH boxes AS (
    SELECT city, shape_set, min(longitude) AS west, min(latitude) AS south,
           max(longitude) AS east, max(latitude) AS north
    FROM listings_clean JOIN city_sources USING (city)
    GROUP BY ALL
), clipped AS (
    SELECT city, shape, b.geoid,
           CASE WHEN x1 <> x2 THEN list_sort([(west - x1) / (x2 - x1), (east - x1) / (x2 - x1)])
                WHEN x1 BETWEEN west AND east THEN [0, 1] ELSE [2, 2] END AS along_x,
           CASE WHEN y1 <> y2 THEN list_sort([(south - y1) / (y2 - y1), (north - y1) / (y2 - y1)])
                WHEN y1 BETWEEN south AND north THEN [0, 1] ELSE [2, 2] END AS along_y,
           (y1 > south) <> (y2 > south) AND west < x1 + (x2 - x1) * (south - y1) / (y2 - y1)
               AS crossed
    FROM boxes JOIN tract_bounds AS b USING (shape_set) JOIN tract_edges USING (shape)
    WHERE min_x <= east AND max_x >= west AND min_y <= north AND max_y >= south
), shapes AS (
    SELECT city, shape, geoid,
           bool_or(greatest(along_x[1], along_y[1], 0) <= least(along_x[2], along_y[2], 1))
               OR count_if(crossed) % 2 = 1 AS meets
    FROM clipped
    GROUP BY ALL
)
SELECT city, geoid AS tract_geoid, bool_or(meets) AS intersects FROM shapes GROUP BY ALL
