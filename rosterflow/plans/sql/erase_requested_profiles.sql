WITH named AS (
    SELECT record_id, username FROM landed_profiles
    WHERE username IN (SELECT username FROM {{_erasure_values}})
        OR lower(trim(email, ' ')) IN (SELECT email FROM {{_erasure_values}})
)
SELECT * FROM landed_profiles
ANTI JOIN named USING (record_id)
ANTI JOIN (SELECT username FROM named WHERE trim(username, ' ') <> '') USING (username)
