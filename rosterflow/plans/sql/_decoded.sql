-- Every message with its profile fields in the lossless types.
SELECT topic, msg_partition, msg_offset, msg_time, msg_value, value_text, doc, fields,
    fields['full_name'] ->> '$' AS full_name,
    fields['gender'] ->> '$' AS gender,
    CASE WHEN json_type(fields['age']) LIKE '%INT' THEN try_cast(fields['age'] AS INTEGER) END AS age,
    fields['address'] ->> '$' AS address,
    fields['city'] ->> '$' AS city,
    fields['email'] ->> '$' AS email,
    fields['phone'] ->> '$' AS phone,
    fields['nation'] ->> '$' AS nation,
    fields['username'] ->> '$' AS username,
    CASE
        WHEN json_type(fields['registered_date']) LIKE '%INT' THEN to_timestamp(fields['registered_date']::BIGINT)
        WHEN fields['registered_date'] LIKE '"____-%' THEN try_cast(fields['registered_date'] ->> '$' AS TIMESTAMPTZ)
    END AS registered_date,
    fields['zip'] ->> '$' AS zip,
    try_cast(fields['latitude']::VARCHAR AS DOUBLE) AS latitude,
    try_cast(fields['longitude']::VARCHAR AS DOUBLE) AS longitude,
    fields['picture'] ->> '$' AS picture
FROM {{_message_fields}}
