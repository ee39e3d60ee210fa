WITH pauses AS (
    SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) AS pause
    FROM {{timed_events}}
    WHERE user_id IS NOT NULL AND t IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY t) AS session_no FROM pauses
)
SELECT user_id, make_timestamp(min(t)) AS started, make_timestamp(max(t)) AS ended, count(*) AS events,
    sum(earned) AS revenue
FROM numbered
GROUP BY user_id, session_no
