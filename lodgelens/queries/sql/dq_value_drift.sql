-- uses: typed_listings
WITH loaded AS (
    SELECT * REPLACE (
        if(regexp_full_match(price, '\s*\$?\s*(\d{1,3}(,\d{3}){1,4}|\d{1,15})(\.\d+)?\s*'),
           try_cast(translate(price, '$,', '') AS DOUBLE), NULL) AS price,
        if(regexp_full_match(minimum_nights, '\s*[+-]?\d+\s*'),
           try_cast(minimum_nights AS INTEGER), NULL) AS minimum_nights)
    FROM typed_listings
    WHERE delivery_id IS NULL
), amounts AS (
    SELECT city, snapshot_date,
           unnest(['accommodates', 'availability_365', 'number_of_reviews', 'reviews_per_month',
                   'estimated_occupancy_l365d', 'estimated_revenue_l365d', 'price',
                   'minimum_nights', 'latitude', 'longitude']) AS column_name,
           unnest([accommodates, availability_365, number_of_reviews, reviews_per_month,
                   estimated_occupancy_l365d, estimated_revenue_l365d, price,
                   minimum_nights, latitude, longitude]) AS amount
    FROM loaded
), bucketed AS (
    SELECT city, snapshot_date, column_name,
           CASE WHEN amount IS NULL THEN 'null'
                WHEN abs(amount) < 1 THEN sign(amount) || ' small'
                ELSE sign(amount) || ' ' || floor(log2(abs(amount))) END AS bucket
    FROM amounts
    UNION ALL
    SELECT city, snapshot_date, 'room_type',
           if(room_type NOT IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room'),
              'other', coalesce(room_type, 'null'))
    FROM loaded
), shares AS (
    SELECT city, snapshot_date AS day, column_name, bucket, count(*) AS records,
           records / sum(records) OVER (PARTITION BY city, snapshot_date, column_name) AS share
    FROM bucketed
    GROUP BY city, snapshot_date, column_name, bucket
), calendar AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY city ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT city, snapshot_date FROM loaded)
    QUALIFY previous_date IS NOT NULL
), gaps AS (
    SELECT city, snapshot_date, previous_date, column_name, bucket,
           sum(if(day = snapshot_date, records, 0)) AS records_now,
           sum(if(day = snapshot_date, share, -share)) AS gap
    FROM calendar JOIN shares USING (city)
    WHERE day IN (snapshot_date, previous_date)
    GROUP BY ALL
)
SELECT city, snapshot_date, previous_date, column_name, sum(records_now)::BIGINT AS row_count,
       sum(if(bucket = 'null', records_now, 0)) / row_count AS null_share,
       round(sum(abs(gap)) / 2, 12) AS shift, shift > 0.25 AS drifted
FROM gaps
GROUP BY city, snapshot_date, previous_date, column_name
