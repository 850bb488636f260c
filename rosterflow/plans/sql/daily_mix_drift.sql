WITH cells AS (
    SELECT * FROM (SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS day, nation, gender, age::VARCHAR AS age
        FROM landed_profiles)
    UNPIVOT INCLUDE NULLS (item FOR field_name IN (nation, gender, age))
), counts AS (
    SELECT landed_date, field_name, item,
        count(*) FILTER (day = landed_date) AS on_day, count(*) FILTER (day < landed_date) AS earlier
    FROM (SELECT DISTINCT day AS landed_date FROM cells) JOIN cells ON day BETWEEN landed_date - 7 AND landed_date
    GROUP BY ALL
), totals AS (
    SELECT *, (sum(on_day) OVER whole)::BIGINT AS day_rows, (sum(earlier) OVER whole)::BIGINT AS baseline_rows
    FROM counts
    WINDOW whole AS (PARTITION BY landed_date, field_name)
)
SELECT landed_date, field_name, day_rows, baseline_rows,
    sum(abs(on_day / day_rows - earlier / baseline_rows)) / 2 AS drift, count(*) FILTER (earlier = 0) AS new_values
FROM totals
WHERE baseline_rows > 0
GROUP BY ALL
