WITH daily AS (
    SELECT day, product_id, round(sum(earned), 4) AS revenue
    FROM {{timed_history}}
    WHERE event_type = 'click' AND product_id IS NOT NULL AND day IS NOT NULL
    GROUP BY day, product_id
), placed AS (
    SELECT *, round(sum(revenue) OVER (PARTITION BY day), 4) AS total,
        CAST(row_number() OVER (PARTITION BY day ORDER BY revenue DESC, product_id) AS INTEGER) AS position
    FROM daily
)
SELECT today.day, today.position, today.product_id, today.revenue,
    if(today.total > 0, today.revenue / today.total, NULL) AS share, eve.position AS previous_position
FROM placed AS today LEFT JOIN placed AS eve ON eve.day = today.day - 1 AND eve.product_id = today.product_id
WHERE today.position <= 10
