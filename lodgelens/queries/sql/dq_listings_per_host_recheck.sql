-- uses: fact_host_summary
SELECT city, neighbourhood_cleansed, avg_listings_per_host,
       total_listings / nullif(host_count, 0) AS calculated
FROM fact_host_summary
