SELECT request_id, zip FROM {{flatten_users}}
