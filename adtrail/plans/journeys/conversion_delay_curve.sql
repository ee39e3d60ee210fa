WITH events AS (
    SELECT *, epoch_us(TIMESTAMP '2025-03-31') AS observed_until
    FROM {{timed_history}}
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND t < observed_until
), cases AS (
    SELECT product_id, min(t) FILTER (event_type = 'conversion' AND t >= clicked) AS converted,
        (coalesce(converted, observed_until) - clicked) // 3600000000 AS hours
    FROM (SELECT *, min(t) FILTER (event_type = 'click') OVER (PARTITION BY user_id, product_id) AS clicked FROM events)
    WHERE clicked IS NOT NULL
    GROUP BY user_id, product_id, clicked, observed_until
), steps AS (
    SELECT product_id, delay_hours, count(*) AS at_risk, count(converted) FILTER (hours = delay_hours) AS conversions
    FROM (SELECT DISTINCT product_id, hours AS delay_hours FROM cases WHERE converted IS NOT NULL)
    JOIN cases USING (product_id)
    WHERE hours >= delay_hours
    GROUP BY ALL
)
SELECT *, 1 - product(1 - conversions / at_risk) OVER (PARTITION BY product_id ORDER BY delay_hours) AS converted_share
FROM steps
