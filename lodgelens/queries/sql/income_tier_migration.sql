-- uses: vw_market_health
SELECT city, from_group, to_group, count(*) AS moves,
       count(DISTINCT neighbourhood_cleansed) AS neighbourhoods,
       count(*) / sum(count(*)) OVER (PARTITION BY city, from_group) AS share
FROM (
    SELECT city, neighbourhood_cleansed, income_group AS from_group,
           lead(income_group) OVER (
               PARTITION BY city, neighbourhood_cleansed ORDER BY year, month) AS to_group
    FROM vw_market_health
    WHERE neighbourhood_cleansed IS NOT NULL
)
WHERE to_group IS NOT NULL
GROUP BY city, from_group, to_group
