-- uses: silver_listings_enriched
SELECT *,
       listing_count / sum(listing_count) OVER (PARTITION BY city, neighbourhood_cleansed)
           AS share_of_neighbourhood,
       listing_count / sum(listing_count) OVER (PARTITION BY city, tract_geoid) AS share_of_tract,
       row_number() OVER (PARTITION BY city, neighbourhood_cleansed
                          ORDER BY listing_count DESC, tract_geoid) = 1 AS main_tract
FROM (
    SELECT city, neighbourhood_cleansed, tract_geoid, count(DISTINCT listing_id) AS listing_count
    FROM silver_listings_enriched
    WHERE listing_id IS NOT NULL AND neighbourhood_cleansed IS NOT NULL AND tract_geoid IS NOT NULL
    GROUP BY ALL
)
