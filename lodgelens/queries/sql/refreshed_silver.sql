-- uses: enriched_listings
-- Each snapshot in its newest edition.
SELECT * FROM enriched_listings
QUALIFY delivery_id IS NOT DISTINCT FROM max(delivery_id) OVER (PARTITION BY city, snapshot_date)
