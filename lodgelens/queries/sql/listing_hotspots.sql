-- uses: nearby_pairs
WITH RECURSIVE close AS (
    SELECT city, listing_id, other.listing_id AS other_id FROM nearby_pairs WHERE metres <= 150
), core AS (
    SELECT city, listing_id FROM close GROUP BY ALL HAVING count(*) >= 8
), reachable AS (
    SELECT city, listing_id AS other_id, listing_id AS start FROM core
    UNION
    SELECT city, listing_id, start
    FROM reachable JOIN close USING (city, other_id) JOIN core USING (city, listing_id)
    WHERE start < listing_id
), members AS (
    SELECT city, listing_id, if(bool_or(other_id = listing_id), 'core', 'border') AS role,
           min(start) AS hotspot_id,
           count(*) OVER (PARTITION BY city, min(start)) AS hotspot_size
    FROM close JOIN reachable USING (city, other_id)
    GROUP BY city, listing_id
)
SELECT city, listing_id, coalesce(role, 'noise') AS role, hotspot_id, hotspot_size
FROM current_listings LEFT JOIN members USING (city, listing_id)
