WITH months AS (
    SELECT nation, date_trunc('month', registered_date AT TIME ZONE 'UTC')::DATE AS month_start,
        count(*) AS registrations
    FROM {{_current}}
    WHERE registered_date <= landed_at
    GROUP BY ALL
)
SELECT months.*, (sum(months.registrations)
    OVER (PARTITION BY months.nation ORDER BY months.month_start))::BIGINT AS running_total,
    coalesce(earlier.registrations, 0) AS year_before
FROM months
LEFT JOIN months earlier
    ON earlier.nation IS NOT DISTINCT FROM months.nation AND earlier.month_start + INTERVAL 1 YEAR = months.month_start
