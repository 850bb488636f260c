SELECT DISTINCT * EXCLUDE (person) REPLACE (try_cast(registered_date AS TIMESTAMPTZ) AS registered_date)
FROM {{_flat_results}}
