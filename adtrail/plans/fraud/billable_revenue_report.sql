WITH events AS (
    SELECT * FROM {{timed_history}} WHERE product_id IS NOT NULL AND t IS NOT NULL
), judged AS (
    SELECT day, product_id, earned, CASE
        WHEN row_number() OVER (PARTITION BY user_id, product_id, t, revenue) > 1 THEN 'repeated'
        WHEN NOT coalesce(revenue BETWEEN 0.01 AND 1.50, false) THEN 'mispriced'
        WHEN NOT EXISTS (
            FROM events shown
            WHERE shown.event_type = 'impression' AND shown.user_id = click.user_id
                AND shown.product_id = click.product_id AND click.t - shown.t BETWEEN 0 AND 1800000000
        ) THEN 'unmatched'
        ELSE 'billable'
    END AS verdict
    FROM events click
    WHERE event_type = 'click'
)
SELECT day, product_id,
    count(*) AS clicks,
    count(*) FILTER (verdict = 'repeated') AS repeated,
    count(*) FILTER (verdict = 'mispriced') AS mispriced,
    count(*) FILTER (verdict = 'unmatched') AS unmatched,
    count(*) FILTER (verdict = 'billable') AS billable,
    sum(earned) AS gross_revenue,
    sum(if(verdict = 'billable', earned, 0.0)) AS billable_revenue
FROM judged
GROUP BY day, product_id
