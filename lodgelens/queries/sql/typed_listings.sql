-- Every raw record with its numbers typed; unreadable ones are null.
SELECT * REPLACE (
    if(regexp_full_match(id, '\s*[+-]?\d+\s*'), try_cast(id AS BIGINT), NULL) AS id,
    if(regexp_full_match(host_id, '\s*[+-]?\d+\s*'),
       try_cast(host_id AS BIGINT), NULL) AS host_id,
    if(regexp_full_match(latitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
           AND isfinite(try_cast(latitude AS DOUBLE)),
       try_cast(latitude AS DOUBLE), NULL) AS latitude,
    if(regexp_full_match(longitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
           AND isfinite(try_cast(longitude AS DOUBLE)),
       try_cast(longitude AS DOUBLE), NULL) AS longitude,
    if(regexp_full_match(accommodates, '\s*[+-]?\d+\s*'),
       try_cast(accommodates AS INTEGER), NULL) AS accommodates,
    if(regexp_full_match(availability_365, '\s*[+-]?\d+\s*'),
       try_cast(availability_365 AS INTEGER), NULL) AS availability_365,
    if(regexp_full_match(number_of_reviews, '\s*[+-]?\d+\s*'),
       try_cast(number_of_reviews AS BIGINT), NULL) AS number_of_reviews,
    if(regexp_full_match(estimated_occupancy_l365d, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
           AND isfinite(try_cast(estimated_occupancy_l365d AS DOUBLE)),
       try_cast(estimated_occupancy_l365d AS DOUBLE), NULL) AS estimated_occupancy_l365d,
    if(regexp_full_match(estimated_revenue_l365d, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
           AND isfinite(try_cast(estimated_revenue_l365d AS DOUBLE)),
       try_cast(estimated_revenue_l365d AS DOUBLE), NULL) AS estimated_revenue_l365d,
    if(regexp_full_match(reviews_per_month, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
           AND isfinite(try_cast(reviews_per_month AS DOUBLE)),
       try_cast(reviews_per_month AS DOUBLE), NULL) AS reviews_per_month
), records AS raw
FROM (FROM listings_raw UNION ALL BY NAME FROM listing_deliveries) AS records
