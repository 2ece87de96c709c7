-- uses: containing_shapes, tract_income_clean
-- Loaded records (delivery_id is null) and delivered ones, with tract and income.
SELECT usable_listings.*, tract_geoid, median_income
FROM usable_listings
JOIN city_sources USING (city)
LEFT JOIN containing_shapes USING (shape_set, latitude, longitude)
LEFT JOIN tract_income_clean USING (income_file, tract_geoid)
