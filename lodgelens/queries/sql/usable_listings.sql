-- uses: typed_listings
-- Loaded records (delivery_id is null) and delivered ones, cleaned.
SELECT id AS listing_id, * EXCLUDE (id, raw, sent_at),
       trim(lower(coalesce(neighbourhood_cleansed, neighbourhood)), ' ') AS neighbourhood_key
FROM typed_listings
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
