WITH entries AS (
    SELECT topic, msg_time, unnest(map_keys(fields)) AS field_name, unnest(map_values(fields)) AS item
    FROM {{_message_fields}}
)
SELECT topic, field_name,
    CASE coalesce(json_type(item), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
        WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_type,
    field_name IN (
        'full_name', 'gender', 'age', 'address', 'city', 'email', 'phone', 'nation', 'username', 'registered_date',
            'zip',
        'latitude', 'longitude', 'picture'
    ) AS declared,
    count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM entries
GROUP BY ALL
