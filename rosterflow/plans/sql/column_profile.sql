WITH cells AS (
    SELECT field_name, item, count(item) OVER (PARTITION BY field_name, item) AS holders
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT * REPLACE (latitude + 0.0 AS latitude, longitude + 0.0 AS longitude) FROM landed_profiles)
    ) UNPIVOT INCLUDE NULLS (item FOR field_name IN (COLUMNS(*)))
), fields AS (
    SELECT column_name AS field_name, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE SELECT * EXCLUDE (record_id, landed_at) FROM landed_profiles)
)
SELECT field_name, count(holders) AS total_rows, count(holders) - count(item) AS null_rows,
    count(DISTINCT item) AS distinct_values, coalesce(max(holders), 0) AS top_value_rows,
    CASE WHEN is_text THEN count(*) FILTER (trim(item, ' ') = '') END AS blank_rows,
    (min(length(item)) FILTER (is_text))::INTEGER AS min_length,
    (max(length(item)) FILTER (is_text))::INTEGER AS max_length
FROM fields LEFT JOIN cells USING (field_name)
GROUP BY field_name, is_text
