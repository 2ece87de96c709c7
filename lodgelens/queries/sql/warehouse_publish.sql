-- uses: fact_neighborhood_month, fact_host_summary, fact_listing_summary
SELECT 'FACT_NEIGHBORHOOD_MONTH' AS table_name, count(*) AS row_count,
       'AVG_AVAILABILITY_365,AVG_ESTIMATED_OCCUPANCY,AVG_REVIEWS_PER_MONTH,CITY,LISTING_COUNT,'
           || 'MEDIAN_INCOME,MONTH,NEIGHBOURHOOD_CLEANSED,REVIEW_COUNT,YEAR' AS column_names,
       true AS success
FROM fact_neighborhood_month
UNION ALL
SELECT 'FACT_HOST_SUMMARY', count(*),
       'AVG_LISTINGS_PER_HOST,CITY,HOST_COUNT,LARGEST_HOST_SIZE,NEIGHBOURHOOD_CLEANSED,'
           || 'TOTAL_LISTINGS', true
FROM fact_host_summary
UNION ALL
SELECT 'FACT_LISTING_SUMMARY', count(*),
       'ACCOMMODATES,AVAILABILITY_365,CITY,ESTIMATED_OCCUPANCY_L365D,ESTIMATED_REVENUE_L365D,'
           || 'LISTING_ID,MONTH,NEIGHBOURHOOD_CLEANSED,NUMBER_OF_REVIEWS,REVIEWS_PER_MONTH,'
           || 'ROOM_TYPE,YEAR', true
FROM fact_listing_summary
