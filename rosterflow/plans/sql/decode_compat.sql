SELECT * EXCLUDE (topic, msg_time, msg_value, value_text, doc, fields) REPLACE (
    fields['age'] ->> '$' AS age,
    CASE WHEN json_type(fields['zip']) LIKE '%INT' THEN try_cast(zip AS BIGINT) END AS zip,
    latitude::FLOAT AS latitude,
    longitude::FLOAT AS longitude,
    CASE WHEN json_type(fields['picture']) = 'VARCHAR' THEN try(from_base64(picture)) END AS picture
)
FROM {{_profile_messages}}
