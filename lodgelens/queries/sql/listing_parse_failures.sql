-- uses: typed_listings
SELECT city, snapshot_date, field[1] AS column_name,
       count(*) FILTER (field[2] IS NULL) AS null_rows,
       count(field[2]) - count(field[3]) AS malformed_rows,
       count(field[3]) AS valid_rows,
       min(field[2]) FILTER (field[3] IS NULL) AS example
FROM (
    SELECT city, snapshot_date, unnest([
        ['id', raw.id, id::TEXT],
        ['host_id', raw.host_id, host_id::TEXT],
        ['latitude', raw.latitude, latitude::TEXT],
        ['longitude', raw.longitude, longitude::TEXT],
        ['accommodates', raw.accommodates, accommodates::TEXT],
        ['availability_365', raw.availability_365, availability_365::TEXT],
        ['number_of_reviews', raw.number_of_reviews, number_of_reviews::TEXT],
        ['reviews_per_month', raw.reviews_per_month, reviews_per_month::TEXT],
        ['estimated_occupancy_l365d', raw.estimated_occupancy_l365d, estimated_occupancy_l365d::TEXT],
        ['estimated_revenue_l365d', raw.estimated_revenue_l365d, estimated_revenue_l365d::TEXT]
    ]) AS field
    FROM typed_listings
    WHERE delivery_id IS NULL
)
GROUP BY ALL
