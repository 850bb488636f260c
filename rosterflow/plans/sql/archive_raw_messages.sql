SELECT topic, msg_partition, msg_offset, msg_time, octet_length(msg_value)::INTEGER AS value_bytes,
    encode(value_text) = msg_value AS valid_utf8, value_text
FROM {{_message_texts}}
