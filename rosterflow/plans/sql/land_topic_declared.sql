SELECT * EXCLUDE (msg_partition, msg_offset) FROM {{decode_compat}}
