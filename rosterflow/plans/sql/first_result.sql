SELECT request_id, username, person ->> '$.name.title' AS title,
    person ->> '$.name.first' AS first_name, person ->> '$.name.last' AS last_name
FROM {{_flat_results}}
WHERE result_no = 0
