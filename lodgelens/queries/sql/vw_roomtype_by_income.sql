-- uses: fact_listing_summary, latest_neighborhood_months
SELECT rooms.*, median_income, ['Low', 'Mid', 'High'][ntile(3) OVER poorest_first] AS income_group
FROM (
    SELECT city, neighbourhood_cleansed, room_type, count(listing_id) AS listing_count,
           avg(estimated_occupancy_l365d) AS avg_occupancy,
           avg(estimated_revenue_l365d) AS avg_revenue, avg(reviews_per_month) AS avg_reviews
    FROM fact_listing_summary
    GROUP BY ALL
) AS rooms
LEFT JOIN latest_neighborhood_months USING (city, neighbourhood_cleansed)
WINDOW poorest_first AS (PARTITION BY city ORDER BY median_income, neighbourhood_cleansed, room_type)
