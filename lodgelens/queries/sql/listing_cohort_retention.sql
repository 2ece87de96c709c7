-- uses: listing_snapshots_dedup
WITH members AS (
    SELECT city, listing_id, snapshot_date AS cohort_date, room_type
    FROM listing_snapshots_dedup
    QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY city, listing_id)
)
SELECT city, cohort_date, members.room_type, snapshot_date, count(*) AS cohort_size,
       count(copies) AS active, count(copies) / count(*) AS retention
FROM members
JOIN (SELECT DISTINCT city, snapshot_date FROM listing_snapshots_dedup) USING (city)
LEFT JOIN listing_snapshots_dedup USING (city, snapshot_date, listing_id)
WHERE snapshot_date >= cohort_date
GROUP BY ALL
