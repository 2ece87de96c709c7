-- uses: fact_listing_summary
SELECT fact.* REPLACE (city_code AS city)
FROM fact_listing_summary AS fact JOIN city_sources ON fact.city = city_sources.city
