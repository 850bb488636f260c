WITH nations AS (
    SELECT zoom, floor(latitude / size)::INTEGER AS cell_row, floor(longitude / size)::INTEGER AS cell_col, nation,
        count(*) AS people
    FROM (SELECT *, unnest([0, 1, 2]) AS zoom, unnest([8, 1, 0.125]) AS size FROM {{_current}})
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
)
SELECT zoom, cell_row, cell_col, sum(people)::BIGINT AS accounts,
    any_value(nation ORDER BY people DESC, nation) AS top_nation
FROM nations
GROUP BY ALL
