SELECT request_id, len(results)::INTEGER AS results, reason FROM {{_parsed_responses}}
