-- uses: current_listings
SELECT city, neighbourhood_cleansed,
       (row_number() OVER (area ORDER BY estimated_revenue_l365d DESC, listing_id))::INTEGER
           AS revenue_rank,
       listing_id, host_id, room_type, estimated_revenue_l365d,
       estimated_revenue_l365d / sum(estimated_revenue_l365d) OVER area AS revenue_share
FROM current_listings
WHERE estimated_revenue_l365d > 0
WINDOW area AS (PARTITION BY city, neighbourhood_cleansed)
QUALIFY revenue_rank <= 5
