-- uses: listings_clean
SELECT *, count(*) OVER (PARTITION BY city, neighbourhood_key) AS spellings,
       first_value(neighbourhood_cleansed) OVER (
           PARTITION BY city, neighbourhood_key ORDER BY row_count DESC, neighbourhood_cleansed
       ) AS preferred_name
FROM (
    SELECT city, neighbourhood_cleansed, neighbourhood_key, count(*) AS row_count
    FROM listings_clean
    WHERE neighbourhood_cleansed IS NOT NULL
    GROUP BY ALL
)
