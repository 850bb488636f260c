WITH sightings AS (
    SELECT * FROM (SELECT msg_partition, msg_offset, msg_time, username, email, phone FROM {{_profile_messages}})
    UNPIVOT (new_value FOR field_name IN (email, phone))
    WHERE username <> ''
)
SELECT msg_partition, msg_offset, field_name, username, msg_time AS changed_at,
    lag(new_value) OVER (PARTITION BY username, field_name ORDER BY msg_time, msg_partition, msg_offset) AS old_value,
    new_value
FROM sightings
QUALIFY old_value <> new_value
