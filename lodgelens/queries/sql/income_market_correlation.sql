-- uses: silver_listings_enriched
SELECT city, snapshot_date, count(*) AS row_count,
       nullif(corr(median_income, estimated_occupancy_l365d), 'NaN') AS corr_occupancy,
       nullif(corr(median_income, estimated_revenue_l365d), 'NaN') AS corr_revenue,
       nullif(corr(median_income, reviews_per_month), 'NaN') AS corr_reviews
FROM silver_listings_enriched
WHERE median_income IS NOT NULL
GROUP BY ALL
