SELECT DISTINCT ON (msg_time, msg_value) * EXCLUDE (topic, msg_partition, msg_offset, msg_value, value_text, doc,
    fields)
FROM {{_profile_messages}}
