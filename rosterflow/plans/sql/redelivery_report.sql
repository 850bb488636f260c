WITH sends AS (
    SELECT topic, msg_time, count(*) AS copies, count(DISTINCT msg_partition) AS partitions
    FROM topic_messages
    GROUP BY topic, msg_time, msg_value
)
SELECT topic, (msg_time AT TIME ZONE 'UTC')::DATE AS msg_date, sum(copies)::BIGINT AS messages, count(*) AS sends,
    count(*) FILTER (copies > 1) AS redelivered, count(*) FILTER (partitions > 1) AS across_partitions,
    max(copies) AS most_copies
FROM sends
GROUP BY ALL
