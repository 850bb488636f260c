WITH sized AS (
    SELECT *, coalesce(octet_length(msg_value), 0) AS size,
        count(*) OVER (PARTITION BY topic, msg_partition, floor(epoch(msg_time) / 60)) AS in_minute
    FROM topic_messages
), days AS (
    SELECT topic, msg_partition, (msg_time AT TIME ZONE 'UTC')::DATE AS msg_date, count(*) AS messages,
        sum(size)::BIGINT AS total_bytes, max(size) AS largest_bytes, max(in_minute) AS peak_minute_messages
    FROM sized
    GROUP BY ALL
)
SELECT *, messages / sum(messages) OVER (PARTITION BY topic, msg_date) AS topic_share FROM days
