WITH stored AS (
    SELECT user_id, event_type, product_id, t, revenue FROM {{timed_history}}
), appended AS (
    FROM stored
    UNION ALL
    SELECT user_id, event_type, product_id, t, if(isfinite(revenue), revenue, NULL) FROM {{timed_events}}
), stages AS (
    SELECT 'start' AS stage, * FROM stored
    UNION ALL
    SELECT 'appended', * FROM appended
    UNION ALL
    SELECT DISTINCT 'rewritten', * FROM appended
)
SELECT stage, CAST(make_timestamp(t) AS DATE) AS day, event_type, count(*) AS row_count,
    count(DISTINCT user_id) AS users, sum(if(isfinite(revenue), revenue, 0.0)) AS revenue
FROM stages
GROUP BY ALL
