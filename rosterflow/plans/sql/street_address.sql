SELECT request_id, address FROM {{flatten_users}}
