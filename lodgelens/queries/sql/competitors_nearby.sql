-- uses: nearby_pairs
SELECT city, listing_id, count(metres) AS nearby,
       count(*) FILTER (other.room_type = room_type) AS same_room_type,
       count(*) FILTER (other.host_id = host_id) AS same_host,
       avg(other.estimated_occupancy_l365d) AS avg_nearby_occupancy
FROM current_listings
LEFT JOIN (FROM nearby_pairs WHERE metres <= 500 AND other.listing_id <> listing_id)
    USING (city, listing_id)
GROUP BY ALL
