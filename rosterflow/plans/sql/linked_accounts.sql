WITH RECURSIVE contacts AS (
    SELECT username, lower(trim(email, ' ')) AS contact FROM landed_profiles
    WHERE username <> '' AND contains(email, '@')
    UNION
    SELECT username, regexp_replace(phone, '[^0-9]', '', 'g') FROM landed_profiles
    WHERE username <> '' AND regexp_matches(phone, '[1-9]')
), reach AS (
    SELECT username, username AS other FROM landed_profiles WHERE username <> ''
    UNION
    SELECT reach.username, theirs.username
    FROM reach JOIN contacts ours ON ours.username = reach.other JOIN contacts theirs ON theirs.contact = ours.contact
)
SELECT username, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY username
