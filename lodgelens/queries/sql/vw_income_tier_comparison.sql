-- uses: vw_market_health
SELECT city, income_group, year, month, avg(median_income) AS avg_median_income,
       sum(listing_count)::BIGINT AS total_listings, sum(review_count)::BIGINT AS total_reviews,
       avg(avg_estimated_occupancy) AS avg_occupancy
FROM vw_market_health
GROUP BY ALL
