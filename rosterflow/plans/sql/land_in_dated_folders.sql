SELECT topic, (msg_time AT TIME ZONE 'UTC')::DATE AS msg_date, count(*) AS landed_rows,
    count(DISTINCT username) AS usernames, min(msg_time) AS first_time, max(msg_time) AS last_time
FROM {{_decoded}}
WHERE topic IN ('streaming-topic', 'partner-topic')
GROUP BY ALL
