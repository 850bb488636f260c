SELECT to_timestamp(floor(epoch(msg_time) / 300) * 300) AS window_start, nation,
    count(*) AS messages, count(DISTINCT username) AS usernames
FROM {{_profile_messages}}
GROUP BY ALL
