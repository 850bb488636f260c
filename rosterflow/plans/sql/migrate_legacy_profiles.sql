SELECT * REPLACE (
    CASE WHEN regexp_full_match(age, ' *-?[0-9]+ *') THEN try_cast(age AS INTEGER) END AS age,
    zip::VARCHAR AS zip,
    round(latitude::DOUBLE, 4) AS latitude,
    round(longitude::DOUBLE, 4) AS longitude,
    to_base64(picture) AS picture
)
FROM legacy_profiles
