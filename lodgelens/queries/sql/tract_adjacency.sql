-- uses: tract_edges
WITH segments AS (
    SELECT DISTINCT shape_set, geoid, list_sort([[x1, y1], [x2, y2]]) AS ends,
           sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2) AS length
    FROM tract_edges
    WHERE [x1, y1] <> [x2, y2]
)
SELECT shape_set, a.geoid AS geoid_a, b.geoid AS geoid_b, count(*) AS shared_segments,
       sum(a.length) AS border_length
FROM segments AS a JOIN segments AS b USING (shape_set, ends)
WHERE a.geoid < b.geoid
GROUP BY ALL
