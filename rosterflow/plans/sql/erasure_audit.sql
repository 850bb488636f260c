WITH held AS (
    SELECT 'landed' AS store, username, email FROM landed_profiles
    UNION ALL SELECT 'legacy', username, email FROM legacy_profiles
    UNION ALL SELECT 'topic', username, email FROM {{_decoded}}
)
SELECT erasure_id, requested_at, count(*) FILTER (store = 'landed') AS landed_rows,
    count(*) FILTER (store = 'legacy') AS legacy_rows, count(*) FILTER (store = 'topic') AS topic_rows
FROM erasure_requests asked
LEFT JOIN held ON (held.username = asked.username AND trim(asked.username, ' ') <> '')
    OR lower(trim(held.email, ' ')) = nullif(lower(trim(asked.email, ' ')), '')
GROUP BY ALL
