-- uses: typed_listings
SELECT delivery_id, city, time_bucket(INTERVAL 15 MINUTES, sent_at) AS window_start,
       count(*) AS row_count,
       count(*) - count(*) FILTER (abs(latitude) <= 90 AND abs(longitude) <= 180) AS bad_coordinates,
       count(*) - count(id) AS missing_ids,
       count(*) - count(estimated_revenue_l365d) AS missing_revenue,
       count(id) - count(DISTINCT id) AS repeated_ids
FROM typed_listings
WHERE delivery_id IS NOT NULL
GROUP BY ALL
