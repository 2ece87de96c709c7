-- uses: listing_snapshots_dedup
SELECT city, snapshot_date, listing_id, room_type, estimated_revenue_l365d,
       count(*) OVER peers AS peer_count,
       quantile_cont(estimated_revenue_l365d, 0.25) OVER peers AS q1,
       quantile_cont(estimated_revenue_l365d, 0.75) OVER peers AS q3,
       q3 + 3 * (q3 - q1) AS upper_fence
FROM listing_snapshots_dedup
WHERE estimated_revenue_l365d > 0
WINDOW peers AS (PARTITION BY city, snapshot_date, room_type)
QUALIFY estimated_revenue_l365d > upper_fence
