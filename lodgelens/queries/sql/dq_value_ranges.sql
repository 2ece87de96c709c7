-- uses: fact_neighborhood_month, fact_host_summary
SELECT min(avg_estimated_occupancy) AS min_occupancy, max(avg_estimated_occupancy) AS max_occupancy,
       min(host_count) AS min_host_count, max(host_count) AS max_host_count,
       min(total_listings) AS min_total_listings, max(total_listings) AS max_total_listings,
       min(avg_listings_per_host) AS min_listings_per_host,
       max(avg_listings_per_host) AS max_listings_per_host
FROM (FROM fact_neighborhood_month UNION ALL BY NAME FROM fact_host_summary)
