-- uses: fact_neighborhood_month, fact_host_summary, fact_listing_summary
SELECT 'fact_neighborhood_month' AS fact_name, city, count(*) AS row_count,
       sum(listing_count)::BIGINT AS listing_total,
       count(DISTINCT neighbourhood_cleansed) AS neighbourhoods
FROM fact_neighborhood_month GROUP BY city
UNION ALL
SELECT 'fact_host_summary', city, count(*), sum(total_listings)::BIGINT,
       count(DISTINCT neighbourhood_cleansed)
FROM fact_host_summary GROUP BY city
UNION ALL
SELECT 'fact_listing_summary', city, count(*), count(listing_id),
       count(DISTINCT neighbourhood_cleansed)
FROM fact_listing_summary GROUP BY city
