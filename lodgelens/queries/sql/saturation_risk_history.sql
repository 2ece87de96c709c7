-- uses: fact_neighborhood_month
WITH standing AS (
    SELECT city, neighbourhood_cleansed, assessed.year, assessed.month, listing_count, review_count
    FROM (SELECT DISTINCT city, year, month FROM fact_neighborhood_month) AS assessed
    JOIN fact_neighborhood_month AS fact USING (city)
    WHERE (fact.year, fact.month) <= (assessed.year, assessed.month)
    QUALIFY row_number() OVER (
        PARTITION BY city, neighbourhood_cleansed, assessed.year, assessed.month
        ORDER BY fact.year DESC, fact.month DESC) = 1
), flagged AS (
    SELECT *, if(listing_count > avg(listing_count) OVER peers,
                 if(review_count < avg(review_count) OVER peers, 'High Risk', 'Medium Risk'),
                 'Low Risk') AS saturation_risk
    FROM standing
    WINDOW peers AS (PARTITION BY city, year, month)
)
SELECT *, lag(saturation_risk) OVER (
           PARTITION BY city, neighbourhood_cleansed ORDER BY year, month) AS previous_risk
FROM flagged
