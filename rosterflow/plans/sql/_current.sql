-- Each account's latest landed row.
SELECT * FROM landed_profiles
WHERE username <> ''
QUALIFY row_number() OVER (PARTITION BY username ORDER BY landed_at DESC, record_id DESC) = 1
