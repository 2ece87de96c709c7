-- uses: listings_clean
SELECT city, listing_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(DISTINCT snapshot_date) AS snapshots, count(DISTINCT host_id) AS hosts,
       first(number_of_reviews ORDER BY snapshot_date, number_of_reviews DESC) AS first_reviews,
       first(number_of_reviews ORDER BY snapshot_date DESC, number_of_reviews DESC) AS last_reviews,
       last_reviews - first_reviews AS review_gain
FROM listings_clean
WHERE listing_id IS NOT NULL
GROUP BY city, listing_id
