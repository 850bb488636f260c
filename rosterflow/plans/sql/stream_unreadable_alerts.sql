WITH memberships AS (
    SELECT to_timestamp((floor(epoch(msg_time) / 900) - unnest([0, 1, 2, 3])) * 900) AS window_start, doc
    FROM {{_message_texts}}
    WHERE topic = 'streaming-topic'
)
SELECT window_start, count(*) AS messages, count(*) - count(doc) AS unreadable,
    unreadable / messages AS unreadable_share, unreadable * 10 > messages AS alert
FROM memberships
GROUP BY window_start
