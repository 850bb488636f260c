-- The places on the globe. DuckDB may skip a range check on the word of Parquet statistics, which ignore NaN.
SELECT * FROM {{_hashed_places}}
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND isfinite(latitude + longitude)
