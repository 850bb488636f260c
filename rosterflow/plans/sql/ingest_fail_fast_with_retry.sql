WITH good AS (
    SELECT request_id FROM {{_flat_results}}
    WHERE result_no = 0 AND latitude IS NOT NULL AND longitude IS NOT NULL AND list_bool_and(json_exists(person, [
        '$.name.title', '$.name.first', '$.name.last', '$.gender', '$.dob.age', '$.location.street.number',
        '$.location.street.name', '$.location.city', '$.location.country', '$.location.postcode', '$.email',
        '$.phone', '$.login.username', '$.registered.date', '$.picture.large'
    ]))
), calls AS (
    SELECT *, bool_and(request_id IN (FROM good))
        OVER (PARTITION BY run_id, attempt ORDER BY call_no, request_id) AS sent
    FROM fetch_requests
), attempts AS (
    SELECT run_id, count(*) FILTER (sent) AS published, bool_and(sent) AS succeeded,
        first(request_id ORDER BY call_no, request_id) FILTER (NOT sent) AS failed_request_id,
        row_number() OVER (PARTITION BY run_id ORDER BY attempt) AS attempt_no
    FROM calls
    GROUP BY run_id, attempt
)
SELECT one.run_id, CASE WHEN two.run_id IS NULL THEN 1 ELSE 2 END AS attempts,
    one.published + coalesce(two.published, 0) AS published,
    coalesce(two.succeeded, one.succeeded) AS succeeded, one.failed_request_id
FROM attempts one
LEFT JOIN attempts two ON two.run_id = one.run_id AND two.attempt_no = 2 AND NOT one.succeeded
WHERE one.attempt_no = 1
