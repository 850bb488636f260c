WITH judged AS (
    SELECT record_id,
        record_id NOT IN (SELECT record_id FROM landed_profiles WHERE COLUMNS(*) IS NOT NULL) AS missing_field,
        NOT regexp_full_match(email, '[^@ ]+@[^@ ]+') AS bad_email,
        age NOT BETWEEN 0 AND 120 AS bad_age,
        abs(latitude) > 90 OR abs(longitude) > 180 AS bad_coordinates,
        registered_date > landed_at AS future_registration,
        1 < row_number() OVER (
            PARTITION BY full_name, gender, age, address, city, email, phone, nation, username, registered_date, zip,
                latitude, longitude, picture, landed_at
            ORDER BY record_id
        ) AS repeated_row
    FROM landed_profiles
)
SELECT record_id, rule_name FROM judged UNPIVOT (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (record_id))))
WHERE is_broken
