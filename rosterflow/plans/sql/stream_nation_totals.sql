SELECT nation, gender, count(*) AS messages, count(age) AS with_age, min(age) AS min_age, max(age) AS max_age,
    avg(age) AS mean_age, max(msg_time) AS last_msg_time
FROM {{_profile_messages}}
GROUP BY ALL
