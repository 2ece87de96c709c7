-- uses: fact_listing_summary
SELECT city, total_rows, floor(10000 * (total_rows - COLUMNS('pct_.*')) / total_rows + 0.5) / 100
FROM (
    SELECT city, count(*) AS total_rows,
           count(accommodates) AS pct_null_accommodates,
           count(availability_365) AS pct_null_availability_365,
           count(estimated_occupancy_l365d) AS pct_null_estimated_occupancy,
           count(estimated_revenue_l365d) AS pct_null_estimated_revenue,
           count(listing_id) AS pct_null_listing_id,
           count(month) AS pct_null_month,
           count(neighbourhood_cleansed) AS pct_null_neighbourhood,
           count(number_of_reviews) AS pct_null_number_of_reviews,
           count(reviews_per_month) AS pct_null_reviews_per_month,
           count(room_type) AS pct_null_room_type
    FROM fact_listing_summary
    GROUP BY city
)
