-- uses: silver_listings_enriched
SELECT city, neighbourhood_cleansed, count(DISTINCT host_id) AS host_count,
       count(DISTINCT listing_id) AS total_listings, avg(host_size) AS avg_listings_per_host,
       max(host_size) AS largest_host_size
FROM (
    SELECT *, if(host_id IS NULL, NULL, count(DISTINCT listing_id) OVER (PARTITION BY host_id))
               AS host_size
    FROM silver_listings_enriched
)
GROUP BY ALL
