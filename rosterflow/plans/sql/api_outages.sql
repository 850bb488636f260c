WITH calls AS (
    SELECT run_id, floor(epoch(requested_at) / 300) AS slot,
        request_id NOT IN (SELECT request_id FROM api_responses WHERE status = 200) AS has_failed
    FROM fetch_requests
), slots AS (
    SELECT slot, 2 * count(*) FILTER (has_failed) > count(*) AS is_bad FROM calls GROUP BY slot
), bad AS (
    SELECT slot, max(slot) FILTER (NOT is_bad) OVER (ORDER BY slot) AS last_good FROM slots QUALIFY is_bad
)
SELECT to_timestamp(min(slot) * 300) AS outage_start, to_timestamp((max(slot) + 1) * 300) AS outage_end,
    count(DISTINCT slot) AS bad_slots, count(*) AS requests, count(*) FILTER (has_failed) AS failed,
    count(DISTINCT run_id) FILTER (has_failed) AS runs_hit
FROM calls JOIN bad USING (slot)
GROUP BY last_good
