WITH filled AS (
    SELECT record_id, landed_at, username, age, registered_date,
        CASE WHEN longitude IS NOT NULL THEN latitude END AS latitude,
        CASE WHEN latitude IS NOT NULL THEN longitude END AS longitude,
        nullif(regexp_replace(COLUMNS('^(full_name|gender|address|city|email|phone|nation|zip|picture)$'), '^ *$', ''),
            '')
    FROM landed_profiles
    WHERE username <> ''
), latest AS (
    SELECT username, any_value(COLUMNS(* EXCLUDE (record_id, landed_at, username)) ORDER BY landed_at DESC,
        record_id DESC)
    FROM filled
    GROUP BY username
)
SELECT full_name, gender, age, address, city, email, phone, nation, username, registered_date, zip, latitude, longitude,
    picture
FROM latest
