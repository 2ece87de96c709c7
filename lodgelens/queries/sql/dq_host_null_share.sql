-- uses: fact_host_summary
SELECT count(*) AS total_rows,
       avg((city IS NULL)::INTEGER) AS pct_null_city,
       avg((neighbourhood_cleansed IS NULL)::INTEGER) AS pct_null_neighborhood,
       avg((host_count IS NULL)::INTEGER) AS pct_null_host_count,
       avg((total_listings IS NULL)::INTEGER) AS pct_null_total_listings,
       avg((avg_listings_per_host IS NULL)::INTEGER) AS pct_null_avg_listings,
       avg((largest_host_size IS NULL)::INTEGER) AS pct_null_largest_host
FROM fact_host_summary
