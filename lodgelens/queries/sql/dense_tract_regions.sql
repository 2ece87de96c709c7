-- uses: tract_supply_density, tract_adjacency
WITH RECURSIVE dense AS (
    SELECT city, shape_set, tract_geoid, listing_count
    FROM tract_supply_density JOIN city_sources USING (city)
    WHERE listings_per_km2 >= 25
), links AS (
    SELECT shape_set, geoid_a AS origin, geoid_b AS tract_geoid FROM tract_adjacency
    UNION ALL SELECT shape_set, geoid_b, geoid_a FROM tract_adjacency
), reachable AS (
    SELECT city, tract_geoid AS start, tract_geoid FROM dense
    UNION
    SELECT dense.city, start, dense.tract_geoid
    FROM dense JOIN links USING (shape_set, tract_geoid)
    JOIN reachable ON reachable.city = dense.city AND reachable.tract_geoid = origin
)
SELECT city, tract_geoid, region_id, count(*) OVER region AS region_tracts,
       (sum(listing_count) OVER region)::BIGINT AS region_listings
FROM dense
JOIN (SELECT city, tract_geoid, min(start) AS region_id FROM reachable GROUP BY ALL)
    USING (city, tract_geoid)
WINDOW region AS (PARTITION BY city, region_id)
