-- uses: usable_listings, tract_bounds
-- Every location with each shape row, of any shape set, that strictly contains it.
WITH candidates AS MATERIALIZED (
    FROM (SELECT DISTINCT latitude, longitude FROM usable_listings)
    JOIN tract_bounds ON longitude BETWEEN min_x AND max_x AND latitude BETWEEN min_y AND max_y
), judged AS (
    SELECT latitude, longitude, shape, b.shape_set, b.geoid, piece,
           count(*) FILTER ((y1 > latitude) <> (y2 > latitude)
               AND longitude < x1 + (x2 - x1) * (latitude - y1) / (y2 - y1)) % 2 = 1 AS inside,
           bool_or((x2 - x1) * (latitude - y1) = (y2 - y1) * (longitude - x1)
               AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)
               AND latitude BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_border
    FROM candidates AS b
    JOIN tract_edges USING (shape)
    GROUP BY latitude, longitude, shape, b.shape_set, b.geoid, piece
)
SELECT latitude, longitude, shape_set, geoid AS tract_geoid
FROM judged
GROUP BY latitude, longitude, shape, shape_set, geoid
HAVING bool_or(inside) AND NOT bool_or(on_border)
