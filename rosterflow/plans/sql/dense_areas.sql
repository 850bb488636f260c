WITH RECURSIVE dense AS (
    SELECT floor(4 * latitude)::INTEGER AS north, (floor(4 * longitude)::INTEGER + 720) % 1440 - 720 AS east,
        count(*) AS people
    FROM {{_current}}
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
    HAVING people >= 3
), reach AS (
    SELECT north, east, people, north AS to_north, east AS to_east FROM dense
    UNION
    SELECT reach.north, reach.east, reach.people, dense.north, dense.east
    FROM reach JOIN dense ON dense.north BETWEEN to_north - 1 AND to_north + 1
        AND abs(dense.east - to_east) IN (0, 1, 1439)
)
SELECT corner[1] AS cell_row, corner[2] AS cell_col, count(*) AS cells, sum(people)::BIGINT AS accounts
FROM (SELECT people, min([to_north, to_east]) AS corner FROM reach GROUP BY north, east, people)
GROUP BY corner
