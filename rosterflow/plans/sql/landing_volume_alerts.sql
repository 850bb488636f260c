WITH counts AS (
    SELECT floor(epoch(landed_at) / 3600)::BIGINT AS hour, count(*) AS landed_rows FROM landed_profiles GROUP BY ALL
), hours AS (
    SELECT hour, coalesce(landed_rows, 0) AS landed_rows
    FROM (SELECT unnest(generate_series(min(hour), max(hour))) AS hour FROM counts) LEFT JOIN counts USING (hour)
), usual AS (
    SELECT *, quantile_disc(landed_rows, 0.5) OVER (
        PARTITION BY hour % 24 ORDER BY hour ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS usual_rows
    FROM hours
    QUALIFY hour >= min(hour) OVER () + 168
)
SELECT to_timestamp(hour * 3600) AS hour_start, landed_rows, usual_rows,
    CASE WHEN 3 * landed_rows < usual_rows THEN 'low' WHEN usual_rows > 0
        AND landed_rows > 3 * usual_rows THEN 'high' END AS alert
FROM usual
