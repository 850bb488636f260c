WITH states AS (
    SELECT *, (address, city, nation, email, phone) AS state FROM landed_profiles WHERE username <> ''
), starts AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY username ORDER BY landed_at, record_id) AS is_start
    FROM states
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY username ORDER BY landed_at, record_id) AS version_no
    FROM starts
)
SELECT username, version_no, address, city, nation, email, phone, min(landed_at) AS valid_from,
    lead(min(landed_at)) OVER (PARTITION BY username ORDER BY version_no) AS valid_to, count(*) AS row_count
FROM numbered
GROUP BY username, version_no, address, city, nation, email, phone
