-- uses: fact_neighborhood_month
SELECT count(*) AS total_rows,
       avg((city IS NULL)::INTEGER) AS pct_null_city,
       avg((neighbourhood_cleansed IS NULL)::INTEGER) AS pct_null_neighborhood,
       avg((month IS NULL)::INTEGER) AS pct_null_month,
       avg((listing_count IS NULL)::INTEGER) AS pct_null_listing_count,
       avg((review_count IS NULL)::INTEGER) AS pct_null_review_count,
       avg((avg_availability_365 IS NULL)::INTEGER) AS pct_null_availability,
       avg((avg_estimated_occupancy IS NULL)::INTEGER) AS pct_null_occupancy,
       avg((avg_reviews_per_month IS NULL)::INTEGER) AS pct_null_reviews_per_month,
       avg((median_income IS NULL)::INTEGER) AS pct_null_income
FROM fact_neighborhood_month
