-- uses: listings_clean
WITH latest AS (
    SELECT *, trim(lower(license), ' ') AS claim
    FROM listings_clean
    WHERE listing_id IS NOT NULL
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY city)
        AND row_number() OVER (
            PARTITION BY city, snapshot_date, listing_id
            ORDER BY last_scraped DESC, host_id DESC, neighbourhood_cleansed DESC, latitude DESC,
                     longitude DESC, room_type DESC, accommodates DESC, number_of_reviews DESC,
                     reviews_per_month DESC, availability_365 DESC, estimated_occupancy_l365d DESC,
                     estimated_revenue_l365d DESC, license DESC, minimum_nights DESC) = 1
), judged AS (
    SELECT *, CASE
        WHEN regexp_full_match(minimum_nights, '\s*[+-]?\d+\s*')
             AND try_cast(minimum_nights AS INTEGER) >= 30 THEN NULL
        WHEN regexp_matches(license, '[0-9]')
            THEN if(count(DISTINCT host_id) OVER (PARTITION BY city, claim) > 1, 'shared', 'own')
        WHEN claim IN ('exempt', 'pending') THEN claim
        ELSE 'none' END AS status
    FROM latest
)
SELECT city, neighbourhood_cleansed, count(*) AS listing_count, count(status) AS short_stay_listings,
       count(*) FILTER (status = 'own') AS own_permit,
       count(*) FILTER (status = 'shared') AS shared_permit,
       count(*) FILTER (status = 'exempt') AS exempt,
       count(*) FILTER (status = 'pending') AS pending,
       count(*) FILTER (status = 'none') AS unlicensed,
       unlicensed / nullif(short_stay_listings, 0) AS unlicensed_share,
       sum(estimated_revenue_l365d) FILTER (status = 'none') AS unlicensed_revenue
FROM judged
GROUP BY city, neighbourhood_cleansed
