-- uses: fact_neighborhood_month
SELECT fact.* REPLACE (city_code AS city)
FROM fact_neighborhood_month AS fact JOIN city_sources ON fact.city = city_sources.city
