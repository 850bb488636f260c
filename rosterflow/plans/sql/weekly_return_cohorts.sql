WITH visits AS (
    SELECT username, date_trunc('week', landed_at AT TIME ZONE 'UTC')::DATE AS week,
        min(week) OVER (PARTITION BY username) AS cohort_week
    FROM landed_profiles
    WHERE username <> ''
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(DISTINCT username) AS active_accounts,
    cohort_size, active_accounts / cohort_size AS return_share
FROM visits JOIN (SELECT cohort_week, count(DISTINCT username) AS cohort_size FROM visits GROUP BY ALL)
    USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
