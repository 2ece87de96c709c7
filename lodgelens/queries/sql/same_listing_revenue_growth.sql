-- uses: listing_snapshots_dedup
WITH monthly AS (
    SELECT city, listing_id, neighbourhood_cleansed, estimated_revenue_l365d AS amount,
           year(snapshot_date)::INTEGER AS year, month(snapshot_date)::INTEGER AS month
    FROM listing_snapshots_dedup
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY city, listing_id, year, month)
)
SELECT city, later.neighbourhood_cleansed, later.year, month, count(*) AS listing_count,
       sum(later.amount) AS revenue, sum(earlier.amount) AS prior_revenue,
       (revenue - prior_revenue) / nullif(prior_revenue, 0) AS growth_rate,
       count(*) FILTER (later.amount > earlier.amount) AS listings_up
FROM monthly AS later JOIN monthly AS earlier USING (city, listing_id, month)
WHERE later.year = earlier.year + 1 AND later.amount IS NOT NULL AND earlier.amount IS NOT NULL
GROUP BY city, later.neighbourhood_cleansed, later.year, month
