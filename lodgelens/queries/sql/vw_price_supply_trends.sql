-- uses: fact_listing_summary
SELECT *, listing_count - lag(listing_count) OVER series AS mom_listing_change,
       mom_listing_change / nullif(lag(listing_count) OVER series, 0) AS mom_listing_growth_rate
FROM (
    SELECT city, neighbourhood_cleansed, year, month, room_type,
           count(listing_id) AS listing_count,
           quantile_cont(estimated_revenue_l365d, 0.5) AS median_revenue,
           avg(estimated_revenue_l365d) AS avg_revenue,
           avg(estimated_occupancy_l365d) AS avg_occupancy,
           avg(availability_365) AS avg_availability,
           sum(number_of_reviews)::BIGINT AS total_reviews
    FROM fact_listing_summary
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY city, neighbourhood_cleansed, room_type ORDER BY year, month)
