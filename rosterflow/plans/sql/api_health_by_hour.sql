WITH hours AS (
    SELECT calls.url, to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, count(*) AS requests,
        count(status) AS answered, count(*) FILTER (status = 200) AS ok,
        list_sort(list(floor((epoch_us(received_at) - epoch_us(requested_at)) / 1000)::BIGINT)
            FILTER (status IS NOT NULL)) AS waits
    FROM fetch_requests calls LEFT JOIN (SELECT DISTINCT * FROM api_responses) USING (request_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (waits), ok / requests AS ok_share,
    waits[(answered + 1) // 2] AS median_wait_ms, waits[(95 * answered + 99) // 100] AS p95_wait_ms
FROM hours
