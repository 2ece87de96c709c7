-- uses: usable_listings
SELECT * EXCLUDE (delivery_id) FROM usable_listings WHERE delivery_id IS NULL
