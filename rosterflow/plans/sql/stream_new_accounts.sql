SELECT username, msg_time AS first_seen, email, nation, count(*) OVER (PARTITION BY username) AS messages
FROM {{_profile_messages}} ANTI JOIN landed_profiles USING (username)
WHERE username <> ''
QUALIFY row_number() OVER (PARTITION BY username ORDER BY msg_time, msg_partition, msg_offset) = 1
