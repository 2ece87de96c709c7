-- uses: listing_snapshots_dedup
SELECT * FROM listing_snapshots_dedup
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY city)
