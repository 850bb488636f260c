SELECT * REPLACE (
    age::VARCHAR AS age,
    try_cast(zip AS BIGINT) AS zip,
    latitude::FLOAT AS latitude,
    longitude::FLOAT AS longitude,
    try(from_base64(picture)) AS picture
)
FROM {{profile_round_trip}}
