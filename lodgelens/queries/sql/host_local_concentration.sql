-- uses: listing_snapshots_dedup
SELECT city, neighbourhood_cleansed, snapshot_date, sum(held)::BIGINT AS listing_count,
       count(*) AS host_count, first(host_id ORDER BY held DESC, host_id) AS top_host_id,
       max(share) AS top_host_share, sum(share * share) AS hhi,
       sum(if(held >= 2, share, 0)) AS multi_host_share
FROM (
    SELECT city, neighbourhood_cleansed, snapshot_date, host_id, count(*) AS held,
           held / sum(held) OVER (PARTITION BY city, neighbourhood_cleansed, snapshot_date) AS share
    FROM listing_snapshots_dedup
    WHERE host_id IS NOT NULL
    GROUP BY city, neighbourhood_cleansed, snapshot_date, host_id
)
GROUP BY ALL
