-- uses: enriched_listings
SELECT delivery_id, city, snapshot_date, listing_id, host_id, neighbourhood_key, latitude,
       longitude, number_of_reviews, tract_geoid, median_income
FROM enriched_listings
WHERE delivery_id IS NOT NULL
