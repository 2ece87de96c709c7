-- uses: fact_neighborhood_month
SELECT * FROM fact_neighborhood_month
