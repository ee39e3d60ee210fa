SELECT day, coalesce(user_id, 'None') AS user_id, CAST(sum(count(*)) OVER (PARTITION BY day) AS BIGINT) AS day_events,
    count(*) AS events
FROM {{timed_history}}
WHERE day IS NOT NULL
GROUP BY 1, 2
QUALIFY 100 * events >= day_events
