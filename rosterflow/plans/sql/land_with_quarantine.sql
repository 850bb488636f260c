WITH cells AS (
    SELECT * FROM (SELECT msg_partition, msg_offset, COLUMNS(* EXCLUDE (msg_partition, msg_offset)) IS NULL
        FROM {{decode_messages}})
    UNPIVOT (is_null FOR field_name IN (COLUMNS(* EXCLUDE (msg_partition, msg_offset))))
), lacking AS (
    SELECT msg_partition, msg_offset, string_agg(field_name, ',' ORDER BY field_name) FILTER (is_null) AS null_fields
    FROM cells
    GROUP BY ALL
)
SELECT msg_partition, msg_offset,
    CASE
        WHEN regexp_full_match(coalesce(value_text, ''), '[ \t\r\n]*') THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN null_fields IS NOT NULL THEN 'incomplete'
        ELSE 'landed'
    END AS verdict,
    CASE WHEN doc IS NOT NULL THEN null_fields END AS bad_fields
FROM {{_message_texts}} JOIN lacking USING (msg_partition, msg_offset)
WHERE topic = 'streaming-topic'
