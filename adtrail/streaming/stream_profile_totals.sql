SELECT coalesce(user_id, 'None') AS user_id, count(*) AS events,
    count(*) FILTER (event_type = 'impression') AS impressions,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'conversion') AS conversions,
    sum(earned) AS revenue,
    arg_max(product_id, seq) FILTER (product_id IS NOT NULL) AS last_product
FROM (
    SELECT user_id, event_type, earned, product_id, seq FROM {{timed_events}}
    UNION ALL
    SELECT user_id, event_type, earned, NULL, NULL FROM {{timed_history}}
)
GROUP BY 1
