SELECT * EXCLUDE (request_id) FROM {{flatten_users}}
