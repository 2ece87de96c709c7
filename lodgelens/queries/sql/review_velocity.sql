-- uses: listing_snapshots_dedup
WITH counted AS (
    FROM listing_snapshots_dedup WHERE number_of_reviews IS NOT NULL
), pairs AS (
    SELECT later.*, later.number_of_reviews - earlier.number_of_reviews AS gain,
           later.snapshot_date - earlier.snapshot_date AS days
    FROM counted AS later
    ASOF JOIN counted AS earlier
      ON later.city = earlier.city AND later.listing_id = earlier.listing_id
     AND later.snapshot_date > earlier.snapshot_date
)
SELECT city, neighbourhood_cleansed, snapshot_date, count(*) AS listing_count,
       sum(greatest(gain, 0))::BIGINT AS new_reviews, count(*) FILTER (gain < 0) AS decreases,
       sum(days)::BIGINT AS listing_days, 30 * new_reviews / listing_days AS reviews_per_30_days
FROM pairs
GROUP BY city, neighbourhood_cleansed, snapshot_date
