-- uses: fact_neighborhood_month
SELECT *, (ntile(3) OVER poorest_first)::INTEGER AS income_tile,
       ['Low', 'Mid', 'High'][income_tile] AS income_group
FROM fact_neighborhood_month
WINDOW poorest_first AS (
    PARTITION BY city ORDER BY median_income, neighbourhood_cleansed, year, month)
