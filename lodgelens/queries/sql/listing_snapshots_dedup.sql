-- uses: listings_clean
SELECT city, snapshot_date, listing_id, last_scraped, host_id, neighbourhood_cleansed, latitude,
       longitude, room_type, accommodates, number_of_reviews, reviews_per_month, availability_365,
       estimated_occupancy_l365d, estimated_revenue_l365d,
       count(*) OVER (PARTITION BY city, snapshot_date, listing_id) AS copies
FROM listings_clean
WHERE listing_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city, snapshot_date, listing_id
    ORDER BY last_scraped DESC, host_id DESC, neighbourhood_cleansed DESC, latitude DESC,
             longitude DESC, room_type DESC, accommodates DESC, number_of_reviews DESC,
             reviews_per_month DESC, availability_365 DESC, estimated_occupancy_l365d DESC,
             estimated_revenue_l365d DESC) = 1
