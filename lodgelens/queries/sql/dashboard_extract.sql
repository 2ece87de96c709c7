-- uses: vw_saturation_risk, vw_host_concentration, vw_roomtype_by_income
SELECT s.* EXCLUDE (avg_estimated_occupancy), host_count, largest_host_share, concentration_risk,
       room_type AS main_room_type, avg_revenue AS main_room_revenue
FROM vw_saturation_risk AS s
JOIN vw_host_concentration AS h
  ON s.city = h.city AND s.neighbourhood_cleansed IS NOT DISTINCT FROM h.neighbourhood_cleansed
JOIN vw_roomtype_by_income AS r
  ON s.city = r.city AND s.neighbourhood_cleansed IS NOT DISTINCT FROM r.neighbourhood_cleansed
QUALIFY row_number() OVER (
    PARTITION BY s.city, s.neighbourhood_cleansed ORDER BY r.listing_count DESC, room_type) = 1
