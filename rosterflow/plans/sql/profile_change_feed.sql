WITH states AS (
    -- Adding zero takes the sign off a negative zero, which would otherwise differ as JSON text.
    SELECT * REPLACE (latitude + 0.0 AS latitude, longitude + 0.0 AS longitude) FROM landed_profiles
    WHERE username <> ''
), latest AS (
    SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY username ORDER BY landed_at DESC, record_id DESC) = 1
), exported AS (
    SELECT * FROM states
    WHERE landed_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY landed_at DESC, record_id DESC) = 1
), compared AS (
    SELECT latest.username, exported.record_id AS old_record_id, latest.record_id AS new_record_id, list_sort([
        name FOR name IN json_keys(to_json(latest))
        IF name NOT IN ('record_id', 'landed_at')
            AND (to_json(latest) ->> name) IS DISTINCT FROM (to_json(exported) ->> name)
    ]) AS differing
    FROM latest LEFT JOIN exported ON exported.username = latest.username
)
SELECT username, CASE WHEN old_record_id IS NULL THEN 'added' ELSE 'changed' END AS change_type,
    old_record_id, new_record_id,
    CASE WHEN old_record_id IS NOT NULL THEN array_to_string(differing, ',') END AS changed_fields
FROM compared
WHERE old_record_id IS NULL OR len(differing) > 0
