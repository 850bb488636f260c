WITH RECURSIVE nodes AS (
    SELECT DISTINCT request_id, received_at, NULL::VARCHAR AS leaf_path, results[1] AS item
    FROM {{_parsed_responses}}
    WHERE reason IS NULL
    UNION ALL
    SELECT request_id, received_at, concat_ws('.', leaf_path, unnest(json_keys(item))),
        unnest(json_extract(item, '$.*'))
    FROM nodes
    WHERE json_type(item) = 'OBJECT'
)
SELECT leaf_path,
    CASE coalesce(json_type(item), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS json_type,
    count(DISTINCT request_id) AS responses, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM nodes
WHERE json_type(item) IS DISTINCT FROM 'OBJECT'
GROUP BY ALL
