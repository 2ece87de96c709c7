-- uses: usable_listings
SELECT listing_id, snapshot_date, delivery_id, last_scraped, city, host_id, room_type,
       number_of_reviews, estimated_revenue_l365d,
       min(snapshot_date) OVER (PARTITION BY listing_id) AS first_seen
FROM usable_listings
WHERE listing_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY listing_id
    ORDER BY snapshot_date DESC, delivery_id DESC, last_scraped DESC, city DESC, host_id DESC,
             room_type DESC, number_of_reviews DESC, estimated_revenue_l365d DESC) = 1
