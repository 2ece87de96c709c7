WITH headers AS (
    SELECT file_id, city, snapshot_date,
           regexp_replace(split_part(csv_text, chr(10), 1), '\r$', '') AS header
    FROM listing_files
    WHERE header <> ''
), found AS (
    SELECT file_id, city, snapshot_date,
           regexp_replace(unnest(string_split(header, ',')), '^"(.*)"$', '\1') AS column_name,
           generate_subscripts(string_split(header, ','), 1)::INTEGER AS place
    FROM headers
), wanted AS (
    SELECT column_name FROM (DESCRIBE listings_raw)
    WHERE column_name NOT IN ('city', 'snapshot_date')
), snapshots AS (
    SELECT city, snapshot_date, count(*) AS files FROM headers GROUP BY ALL
)
SELECT city, snapshot_date, column_name, column_name IN (FROM wanted) AS expected,
       count(DISTINCT file_id) AS files_with, files - files_with AS files_without,
       min(place) AS min_position, max(place) AS max_position
FROM (FROM found UNION ALL BY NAME SELECT city, snapshot_date, column_name FROM snapshots, wanted)
JOIN snapshots USING (city, snapshot_date)
GROUP BY city, snapshot_date, column_name, files
