-- uses: listings_clean, silver_listings_enriched
SELECT city, snapshot_date, count(raw) AS raw_rows, count(raw) - count(kept) AS dropped_rows,
       count(silver) - count(kept) AS extra_rows, count(silver) AS silver_rows,
       count(silver) - count(tract_geoid) AS without_tract,
       count(tract_geoid) - count(median_income) AS without_income
FROM (
    SELECT city, snapshot_date, 1 AS raw FROM listings_raw
    UNION ALL BY NAME
    SELECT city, snapshot_date, 1 AS kept FROM listings_clean JOIN city_sources USING (city)
    UNION ALL BY NAME
    SELECT city, snapshot_date, 1 AS silver, tract_geoid, median_income
    FROM silver_listings_enriched
)
GROUP BY ALL
