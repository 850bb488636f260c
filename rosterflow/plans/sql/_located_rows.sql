-- The landed rows on the globe.
SELECT * FROM landed_profiles
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND isfinite(latitude + longitude)
