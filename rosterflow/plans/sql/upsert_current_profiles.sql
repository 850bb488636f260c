WITH records AS (
    SELECT * RENAME (landed_at AS updated_at), 'landed' AS origin FROM landed_profiles
    UNION ALL BY NAME
    SELECT * EXCLUDE (topic, msg_value, value_text, doc, fields) RENAME (msg_time AS updated_at), 'topic' AS origin
    FROM {{_profile_messages}}
)
SELECT * EXCLUDE (record_id, msg_partition, msg_offset) FROM records
WHERE username <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY username ORDER BY updated_at DESC, origin DESC, record_id DESC, msg_partition DESC, msg_offset DESC
)
