-- uses: listings_clean
WITH fetched AS (
    SELECT city, snapshot_date, listing_id, room_type,
           if(regexp_full_match(price, '\s*\$?\s*(\d{1,3}(,\d{3}){1,4}|\d{1,15})(\.\d+)?\s*'),
              try_cast(translate(price, '$,', '') AS DOUBLE), NULL) AS nightly
    FROM listings_clean
    WHERE listing_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, snapshot_date, listing_id
                               ORDER BY last_scraped DESC, nightly DESC, room_type DESC) = 1
), priced AS (
    SELECT *, dense_rank() OVER (PARTITION BY city ORDER BY snapshot_date) AS place
    FROM fetched
    WHERE nightly > 0
), snapshots AS (
    SELECT later.city, later.room_type, later.snapshot_date, count(*) AS priced_listings,
           exp(avg(ln(later.nightly))) AS typical_price, count(earlier.nightly) AS matched_listings,
           exp(avg(ln(later.nightly / earlier.nightly))) - 1 AS price_change
    FROM priced AS later
    LEFT JOIN priced AS earlier
      ON earlier.city = later.city AND earlier.listing_id = later.listing_id
     AND earlier.place = later.place - 1 AND earlier.room_type IS NOT DISTINCT FROM later.room_type
    GROUP BY ALL
)
SELECT *, 100 * product(1 + coalesce(price_change, 0)) OVER (
           PARTITION BY city, room_type ORDER BY snapshot_date) AS price_index
FROM snapshots
