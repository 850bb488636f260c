SELECT DISTINCT calls.request_id, run_id, requested_at, status IS NULL AS overdue, status, received_at
FROM fetch_requests calls
LEFT JOIN api_responses replies ON replies.request_id = calls.request_id AND status IS NOT NULL
    AND epoch_us(received_at) - epoch_us(requested_at) BETWEEN 0 AND 120000000
