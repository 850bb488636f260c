WITH flows AS (
    SELECT from_nation, to_nation, count(*) AS moves, count(DISTINCT username) AS accounts,
        min(landed_at) AS first_move_at, max(landed_at) AS last_move_at
    FROM (
        SELECT username, landed_at, nation AS to_nation,
            lag(nation) OVER (PARTITION BY username ORDER BY landed_at, record_id) AS from_nation
        FROM landed_profiles SEMI JOIN countries USING (nation)
        WHERE username <> ''
    )
    WHERE from_nation <> to_nation
    GROUP BY ALL
)
SELECT there.from_nation, there.to_nation, there.moves, there.accounts,
    there.moves - coalesce(back.moves, 0) AS net_moves,
    there.first_move_at, there.last_move_at
FROM flows there LEFT JOIN flows back ON back.from_nation = there.to_nation AND back.to_nation = there.from_nation
