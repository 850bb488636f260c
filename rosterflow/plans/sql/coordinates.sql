SELECT request_id, latitude, longitude FROM {{flatten_users}}
