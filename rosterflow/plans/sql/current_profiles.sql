SELECT * FROM {{_current}}
JOIN (SELECT username, min(landed_at) AS first_landed_at, count(*) AS row_count FROM landed_profiles GROUP BY ALL)
    USING (username)
