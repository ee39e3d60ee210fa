SELECT day, event_type, count(*) AS row_count, count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products,
    sum(if(isfinite(revenue), revenue, 0.0)) AS revenue
FROM (
    SELECT day, event_type, user_id, product_id, revenue FROM {{timed_history}}
    UNION ALL
    SELECT CAST(event_time AS DATE), event_type, user_id, product_id, revenue
    FROM {{decoded_messages}}
    WHERE problem IS NULL
)
GROUP BY day, event_type
