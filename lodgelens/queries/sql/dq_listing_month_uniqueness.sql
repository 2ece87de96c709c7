-- uses: fact_listing_summary
SELECT count(*) AS total_rows,
       count(DISTINCT (listing_id, month)) FILTER (listing_id IS NOT NULL) AS unique_rows,
       count(DISTINCT (listing_id, year, month)) FILTER (listing_id IS NOT NULL)
           AS unique_rows_with_year
FROM fact_listing_summary
