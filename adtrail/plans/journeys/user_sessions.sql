WITH pauses AS (
    SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) AS pause
    FROM {{timed_history}}
    WHERE user_id IS NOT NULL AND t IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY t) AS session_no FROM pauses
)
SELECT user_id, session_no, make_timestamp(min(t)) AS started, make_timestamp(max(t)) AS ended, count(*) AS events,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'conversion') AS conversions,
    sum(earned) AS revenue,
    first(product_id ORDER BY t, product_id NULLS LAST) AS entry_product
FROM numbered
GROUP BY user_id, session_no
