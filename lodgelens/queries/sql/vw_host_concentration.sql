-- uses: fact_host_summary, latest_neighborhood_months
SELECT fact_host_summary.*, largest_host_size / nullif(total_listings, 0) AS largest_host_share,
       if(largest_host_share > 0.2, 'High', if(largest_host_share > 0.1, 'Medium', 'Low'))
           AS concentration_risk,
       median_income, ['Low', 'Mid', 'High'][ntile(3) OVER poorest_first] AS income_group
FROM fact_host_summary
LEFT JOIN latest_neighborhood_months USING (city, neighbourhood_cleansed)
WINDOW poorest_first AS (PARTITION BY city ORDER BY median_income, neighbourhood_cleansed)
