-- uses: refreshed_host_summary, fact_host_summary
SELECT later.*, earlier.total_listings AS previous_total_listings,
       earlier.largest_host_size AS previous_largest_host_size
FROM refreshed_host_summary AS later
LEFT JOIN fact_host_summary AS earlier
  ON later.city = earlier.city
 AND later.neighbourhood_cleansed IS NOT DISTINCT FROM earlier.neighbourhood_cleansed
