WITH gaps AS (
    SELECT username, msg_time,
        epoch_us(msg_time) - epoch_us(lag(msg_time) OVER (PARTITION BY username ORDER BY msg_time)) AS gap
    FROM {{_profile_messages}}
    WHERE username <> ''
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY username ORDER BY msg_time) AS burst FROM gaps
)
SELECT username, min(msg_time) AS burst_start, max(msg_time) AS burst_end, count(*) AS messages
FROM numbered
GROUP BY username, burst
