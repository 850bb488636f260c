WITH tidied AS (
    SELECT msg_partition, msg_offset, msg_time, age, registered_date, latitude, longitude,
        abs(latitude) <= 90 AND abs(longitude) <= 180 AS on_globe,
        nullif(trim(regexp_replace(
            COLUMNS('^(full_name|gender|address|city|email|phone|nation|username|zip|picture)$'),
            '[ \t\r\n\x{A0}]+', ' ', 'g'), ' '), '')
    FROM {{_profile_messages}}
), cleaned AS (
    SELECT msg_partition, msg_offset, full_name, lower(gender) AS gender,
        CASE WHEN age BETWEEN 0 AND 120 THEN age END AS age,
        address, city, lower(email) AS email, phone, nation, username,
        CASE WHEN registered_date <= msg_time THEN registered_date END AS registered_date, zip,
        CASE WHEN on_globe THEN latitude END AS latitude, CASE WHEN on_globe THEN longitude END AS longitude, picture
    FROM tidied
)
SELECT * FROM cleaned
EXCEPT
SELECT * FROM cleaned WHERE COLUMNS(* EXCLUDE (msg_partition, msg_offset)) IS NULL
