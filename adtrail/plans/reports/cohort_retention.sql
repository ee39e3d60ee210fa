WITH weeks AS (
    SELECT user_id, earned, CAST(date_trunc('week', day) AS DATE) AS monday,
        min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM {{timed_history}}
    WHERE user_id IS NOT NULL AND day IS NOT NULL
), sizes AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY cohort_week
)
SELECT cohort_week, CAST((monday - cohort_week) // 7 AS INTEGER) AS week_offset, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention, sum(earned) AS revenue
FROM weeks JOIN sizes USING (cohort_week)
GROUP BY cohort_week, monday, cohort_users
