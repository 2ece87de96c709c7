-- uses: listings_clean
WITH RECURSIVE holdings AS (
    SELECT DISTINCT host_id, listing_id, city,
           if(regexp_matches(license, '[0-9]'), trim(lower(license), ' '), NULL) AS permit
    FROM listings_clean
    WHERE host_id IS NOT NULL
), links AS (
    SELECT a.host_id, b.host_id AS other_id FROM holdings AS a JOIN holdings AS b USING (listing_id)
    UNION
    SELECT a.host_id, b.host_id FROM holdings AS a JOIN holdings AS b USING (city, permit)
), reachable AS (
    SELECT DISTINCT host_id, host_id AS start FROM holdings
    UNION
    SELECT other_id, start FROM reachable JOIN links USING (host_id) WHERE start < other_id
), members AS (
    SELECT host_id, min(start) AS operator_id FROM reachable GROUP BY host_id
), operators AS (
    SELECT operator_id, count(DISTINCT host_id) AS operator_hosts,
           count(DISTINCT listing_id) AS operator_listings
    FROM members JOIN holdings USING (host_id)
    GROUP BY operator_id
)
SELECT * FROM members JOIN operators USING (operator_id)
