-- uses: latest_neighborhood_months
SELECT city, neighbourhood_cleansed, listing_count, review_count, avg_estimated_occupancy,
       median_income, ['Low', 'Mid', 'High'][ntile(3) OVER poorest_first] AS income_group,
       if(listing_count > avg(listing_count) OVER whole_city,
          if(review_count < avg(review_count) OVER whole_city, 'High Risk', 'Medium Risk'),
          'Low Risk') AS saturation_risk
FROM latest_neighborhood_months
WINDOW whole_city AS (PARTITION BY city),
       poorest_first AS (PARTITION BY city ORDER BY median_income, neighbourhood_cleansed)
