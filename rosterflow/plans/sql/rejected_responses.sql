SELECT DISTINCT request_id, url, status, body, received_at, reason FROM {{_parsed_responses}} WHERE reason IS NOT NULL
