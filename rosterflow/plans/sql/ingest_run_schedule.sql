WITH runs AS (
    SELECT run_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS calls,
        floor(epoch(started_at) / 300)::BIGINT AS slot
    FROM fetch_requests
    GROUP BY run_id
)
SELECT run_id, started_at, ended_at, calls,
    greatest((epoch_us(max(ended_at) OVER earlier) - epoch_us(started_at)) // 1000, 0) AS overlap_ms,
    greatest(slot - max(slot) OVER earlier - 1, 0) AS missed_before
FROM runs
WINDOW earlier AS (ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
