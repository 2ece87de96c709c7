-- uses: enriched_listings
SELECT * EXCLUDE (delivery_id) FROM enriched_listings WHERE delivery_id IS NULL
