-- uses: fact_neighborhood_month, fact_host_summary
SELECT *
FROM (SELECT city, count(*) AS row_count FROM fact_neighborhood_month GROUP BY ALL)
JOIN (SELECT city, count(*) AS neighborhoods FROM fact_host_summary GROUP BY ALL) USING (city)
