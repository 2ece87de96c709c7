-- uses: silver_listings_enriched
SELECT city, neighbourhood_cleansed,
       year(snapshot_date)::INTEGER AS year, month(snapshot_date)::INTEGER AS month,
       count(DISTINCT listing_id) AS listing_count, sum(number_of_reviews)::BIGINT AS review_count,
       avg(reviews_per_month) AS avg_reviews_per_month, avg(availability_365) AS avg_availability_365,
       avg(estimated_occupancy_l365d) AS avg_estimated_occupancy,
       avg(median_income) AS median_income
FROM silver_listings_enriched
GROUP BY ALL
