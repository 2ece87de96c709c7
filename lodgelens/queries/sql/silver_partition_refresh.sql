-- uses: refreshed_silver
SELECT city, snapshot_date, delivery_id, count(*) AS row_count,
       count(DISTINCT listing_id) AS listing_count, sum(number_of_reviews)::BIGINT AS review_count,
       count(tract_geoid) AS rows_with_tract, count(median_income) AS rows_with_income
FROM refreshed_silver
GROUP BY ALL
