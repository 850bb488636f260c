WITH forms AS (
    SELECT fields, to_json(declared) AS declared, to_json(lossless) AS lossless
    FROM {{_profile_messages}}
    JOIN {{decode_compat}} declared USING (msg_partition, msg_offset)
    JOIN {{decode_messages}} lossless USING (msg_partition, msg_offset)
), names AS (
    SELECT unnest([
        'full_name', 'gender', 'age', 'address', 'city', 'email', 'phone', 'nation', 'username', 'registered_date',
            'zip',
        'latitude', 'longitude', 'picture'
    ]) AS field_name
)
SELECT field_name, count(fields) AS sent,
    count(fields) FILTER ((declared ->> field_name) IS NULL) AS lost_declared,
    count(fields) FILTER ((lossless ->> field_name) IS NULL) AS lost_lossless
FROM names LEFT JOIN forms ON json_type(fields[field_name]) <> 'NULL'
GROUP BY field_name
