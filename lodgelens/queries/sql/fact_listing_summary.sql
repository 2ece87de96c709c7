-- uses: silver_listings_enriched
SELECT listing_id, city, neighbourhood_cleansed,
       year(snapshot_date)::INTEGER AS year, month(snapshot_date)::INTEGER AS month,
       room_type, accommodates, number_of_reviews, reviews_per_month, availability_365,
       estimated_occupancy_l365d, estimated_revenue_l365d
FROM silver_listings_enriched
