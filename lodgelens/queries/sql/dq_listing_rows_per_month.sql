-- uses: fact_listing_summary
SELECT year, month, count(*) AS row_count FROM fact_listing_summary GROUP BY ALL ORDER BY ALL
