-- uses: fact_neighborhood_month, fact_host_summary, fact_listing_summary
SELECT fact_name, city, neighbourhood_cleansed, listing_id, year, month, count(*) AS row_count
FROM (
    SELECT 'fact_neighborhood_month' AS fact_name, city, neighbourhood_cleansed, year, month
    FROM fact_neighborhood_month
    UNION ALL BY NAME
    SELECT 'fact_host_summary' AS fact_name, city, neighbourhood_cleansed FROM fact_host_summary
    UNION ALL BY NAME
    SELECT 'fact_listing_summary' AS fact_name, city, listing_id, year, month
    FROM fact_listing_summary
)
GROUP BY ALL
HAVING row_count > 1
