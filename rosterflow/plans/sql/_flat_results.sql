-- Every object in every response's results, flattened.
WITH people AS (
    SELECT request_id, (generate_subscripts(results, 1) - 1)::INTEGER AS result_no, unnest(results) AS person
    FROM {{_parsed_responses}}
), parts AS (
    SELECT *, md5(person ->> '$.location.postcode') AS digest,
        try_cast(person ->> '$.location.coordinates.latitude' AS DOUBLE) AS north,
        try_cast(person ->> '$.location.coordinates.longitude' AS DOUBLE) AS east
    FROM people
    WHERE json_type(person) = 'OBJECT'
)
SELECT request_id, result_no, person,
    (person ->> '$.name.title') || '. ' || (person ->> '$.name.first') || ' '
        || (person ->> '$.name.last') AS full_name,
    person ->> '$.gender' AS gender,
    CASE WHEN json_type(person, '$.dob.age') LIKE '%INT' THEN try_cast(person ->> '$.dob.age' AS INTEGER) END AS age,
    (person ->> '$.location.street.number') || ', ' || (person ->> '$.location.street.name') AS address,
    person ->> '$.location.city' AS city,
    person ->> '$.email' AS email,
    person ->> '$.phone' AS phone,
    person ->> '$.location.country' AS nation,
    person ->> '$.login.username' AS username,
    person ->> '$.registered.date' AS registered_date,
    (('0x' || digest[:16])::UBIGINT::UHUGEINT * '18446744073709551616'::UHUGEINT
        + ('0x' || digest[17:])::UBIGINT::UHUGEINT)::VARCHAR AS zip,
    CASE WHEN isfinite(north) THEN north END AS latitude,
    CASE WHEN isfinite(east) THEN east END AS longitude,
    person ->> '$.picture.large' AS picture
FROM parts
