SELECT CASE WHEN trim(username, ' ') <> '' THEN username END AS username,
    nullif(lower(trim(email, ' ')), '') AS email
FROM erasure_requests
