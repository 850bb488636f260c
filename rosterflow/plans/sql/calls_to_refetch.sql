SELECT DISTINCT request_id, fetch_requests.url, run_id, status,
    CASE
        WHEN received_at IS NULL THEN 'never_stored'
        WHEN reason IN ('no_reply', 'bad_body') THEN reason
        WHEN status // 100 = 5 THEN 'server_error'
        WHEN status IN (408, 425, 429) THEN 'try_later'
    END AS cause
FROM fetch_requests LEFT JOIN {{_parsed_responses}} USING (request_id)
WHERE cause IS NOT NULL
