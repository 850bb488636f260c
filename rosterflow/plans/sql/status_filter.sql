SELECT * FROM api_responses WHERE status = 200
