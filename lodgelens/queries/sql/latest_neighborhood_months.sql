-- uses: fact_neighborhood_month
SELECT * FROM fact_neighborhood_month
QUALIFY row_number() OVER (
    PARTITION BY city, neighbourhood_cleansed ORDER BY year DESC, month DESC) = 1
