-- uses: fact_neighborhood_month, fact_host_summary, fact_listing_summary
SELECT city,
       (SELECT count(*) FROM silver_listings_enriched WHERE city = c.city) AS silver_rows,
       (SELECT count(*) FROM fact_neighborhood_month WHERE city = c.city) AS neighborhood_rows,
       (SELECT count(*) FROM fact_host_summary WHERE city = c.city) AS host_rows,
       (SELECT count(*) FROM fact_listing_summary WHERE city = c.city) AS listing_rows
FROM city_sources AS c
