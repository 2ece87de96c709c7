SELECT income_file, right(geo_id, 11) AS tract_geoid,
       CASE WHEN b19013_001e NOT LIKE '-%'
            THEN try_cast(regexp_replace(b19013_001e, '[^0-9]', '', 'g') AS DOUBLE)
       END AS median_income
FROM tract_income_raw
WHERE geo_id LIKE '1400000US%' AND regexp_matches(geo_id, 'US[0-9]{11}$')
