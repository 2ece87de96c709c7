-- uses: usable_listings
WITH editions AS (
    SELECT delivery_id, city, snapshot_date, listing_id,
           list_sort(list(DISTINCT (host_id, latitude, longitude, room_type, number_of_reviews)))
               AS variants
    FROM usable_listings
    WHERE listing_id IS NOT NULL
    GROUP BY delivery_id, city, snapshot_date, listing_id
), chain AS (
    SELECT *, lag(delivery_id) OVER (PARTITION BY city, snapshot_date ORDER BY delivery_id)
               AS replaces_delivery_id
    FROM (SELECT DISTINCT delivery_id, city, snapshot_date FROM editions)
    WHERE delivery_id IS NOT NULL
), later AS (
    SELECT chain.*, listing_id, variants
    FROM chain JOIN editions USING (delivery_id, city, snapshot_date)
), earlier AS (
    SELECT chain.*, listing_id, variants
    FROM chain JOIN editions USING (city, snapshot_date)
    WHERE editions.delivery_id IS NOT DISTINCT FROM replaces_delivery_id
)
SELECT delivery_id, city, snapshot_date,
       max(later.replaces_delivery_id) AS replaces_delivery_id,
       count(*) FILTER (earlier.variants IS NULL) AS added,
       count(*) FILTER (later.variants IS NULL) AS removed,
       count(*) FILTER (later.variants <> earlier.variants) AS changed,
       count(*) FILTER (later.variants = earlier.variants) AS unchanged
FROM later FULL JOIN earlier USING (delivery_id, city, snapshot_date, listing_id)
GROUP BY ALL
