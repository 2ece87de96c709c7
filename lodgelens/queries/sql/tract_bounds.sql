-- uses: tract_edges
SELECT shape, shape_set, geoid,
       min(x1) AS min_x, min(y1) AS min_y, max(x1) AS max_x, max(y1) AS max_y
FROM tract_edges
GROUP BY ALL
