SELECT user_id,
    count(*) FILTER (event_type = 'impression') AS impressions,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'conversion') AS conversions,
    count(DISTINCT day) AS active_days
FROM {{timed_history}}
WHERE user_id IS NOT NULL
GROUP BY user_id
