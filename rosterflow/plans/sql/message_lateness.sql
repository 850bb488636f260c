WITH arrivals AS (
    SELECT topic, msg_partition,
        (epoch_us(max(msg_time) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset))
            - epoch_us(msg_time)) // 1000 AS millis
    FROM topic_messages
)
SELECT topic, msg_partition, count(*) AS messages, count(*) FILTER (millis > 0) AS late,
    count(*) FILTER (millis > 60000) AS over_minute, count(*) FILTER (millis > 3600000) AS over_hour,
    count(*) FILTER (millis > 86400000) AS over_day, max(millis) AS max_lateness_ms
FROM arrivals
GROUP BY ALL
