-- uses: tract_bounds
WITH rings AS (
    SELECT shape, piece, ring, count(*) + 1 AS points,
           abs(sum((x2 - x1) * ((y1 - y0) + (y2 - y0)))) / 2 AS area
    FROM tract_edges
    GROUP BY ALL
), measured AS (
    SELECT shape, max(piece)::INTEGER AS piece_count,
           count_if(ring > 1)::INTEGER AS hole_count, sum(points)::INTEGER AS point_count,
           sum(if(ring = 1, area, -area)) AS area
    FROM rings
    GROUP BY shape
)
SELECT s.shape_set, s.geoid AS tract_geoid, if(area IS NULL, 'empty', 'ok') AS status,
       piece_count, hole_count, point_count, min_x, min_y, max_x, max_y, area
FROM numbered_shapes AS s
LEFT JOIN measured USING (shape)
LEFT JOIN tract_bounds USING (shape)
