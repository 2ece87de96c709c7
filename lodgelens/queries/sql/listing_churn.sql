-- uses: listing_snapshots_dedup
WITH snapshots AS (
    SELECT city, snapshot_date, list(listing_id) AS present,
           lag(snapshot_date) OVER in_time AS previous_date,
           coalesce(lag(present) OVER in_time, []) AS previous,
           coalesce(flatten(list(present) OVER (
               in_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS earlier
    FROM listing_snapshots_dedup
    GROUP BY city, snapshot_date
    WINDOW in_time AS (PARTITION BY city ORDER BY snapshot_date)
)
SELECT city, snapshot_date, previous_date, len(present) AS listing_count,
       len(list_intersect(present, previous)) AS kept,
       len(present) - len(list_intersect(present, earlier)) AS new_listings,
       listing_count - kept - new_listings AS returned, len(previous) - kept AS departed
FROM snapshots
