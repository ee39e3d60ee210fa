SELECT CAST(make_timestamp(t) AS DATE) AS day, product_id, count(*) AS events,
    count(*) FILTER (event_type = 'click') AS clicks, sum(earned) AS revenue,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS change
FROM (
    SELECT t, product_id, event_type, earned, false AS is_new FROM {{timed_history}}
    UNION ALL
    SELECT t, product_id, event_type, earned, true FROM {{timed_events}}
)
WHERE t IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
