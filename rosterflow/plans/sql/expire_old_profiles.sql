SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS landed_date, count(*) AS rows_before,
    count(*) FILTER (landed_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
        OR record_id IN (SELECT record_id FROM {{_current}})) AS rows_kept,
    rows_before - rows_kept AS rows_removed
FROM landed_profiles
GROUP BY landed_date
