SELECT request_id, full_name FROM {{flatten_users}}
