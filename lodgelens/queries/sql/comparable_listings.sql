-- uses: nearby_pairs
SELECT city, listing_id,
       (row_number() OVER (PARTITION BY city, listing_id
                           ORDER BY round(100 * metres), other.listing_id))::INTEGER AS nearness_rank,
       other.listing_id AS comparable_id, round(100 * metres)::BIGINT AS distance_cm,
       other.estimated_revenue_l365d AS comparable_revenue
FROM nearby_pairs
WHERE other.listing_id <> listing_id AND other.room_type = own.room_type
  AND comparable_revenue IS NOT NULL
QUALIFY nearness_rank <= 5
