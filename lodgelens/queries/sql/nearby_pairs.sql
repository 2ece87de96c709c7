-- uses: current_listings
-- Each current listing with every one of its city within a kilometre, itself included.
SELECT a.city, a.listing_id, a AS own, b AS other,
       2 * 6371000 * asin(sqrt(least(1,
           sin(radians(b.latitude - a.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS metres
FROM current_listings AS a
JOIN current_listings AS b ON a.city = b.city AND abs(a.latitude - b.latitude) < 0.01
WHERE metres <= 1000
