-- uses: numbered_shapes
-- One row per ring segment. Geometry text is taken to be either empty or well formed.
WITH pieces AS (
    SELECT shape, shape_set, geoid, unnest(texts) AS text, generate_subscripts(texts, 1) AS piece
    FROM (SELECT *, regexp_extract_all(geometry_wkt, '\((\s*\([^()]+\)\s*,?)+\)') AS texts
          FROM numbered_shapes)
), rings AS (
    SELECT * EXCLUDE (text, texts), unnest(texts) AS text, generate_subscripts(texts, 1) AS ring
    FROM (SELECT *, regexp_extract_all(text, '\(([^()]+)\)', 1) AS texts FROM pieces)
), points AS (
    SELECT * EXCLUDE (text, texts), generate_subscripts(texts, 1) AS place,
           regexp_extract_all(unnest(texts), '\S+')::DOUBLE[] AS point
    FROM (SELECT *, string_split(text, ',') AS texts FROM rings)
)
SELECT shape, shape_set, geoid, piece, ring, point[1] AS x1, point[2] AS y1,
       lead(point[1]) OVER along AS x2, lead(point[2]) OVER along AS y2,
       first_value(point[2]) OVER along AS y0
FROM points
WINDOW along AS (PARTITION BY shape, piece, ring ORDER BY place)
QUALIFY x2 IS NOT NULL
