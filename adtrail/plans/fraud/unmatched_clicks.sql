WITH clicked AS (
    SELECT *, NOT EXISTS (
        FROM {{ad_contacts}} AS shown
        WHERE shown.event_type = 'impression' AND shown.user_id = click.user_id AND shown.product_id = click.product_id
            AND click.t - shown.t BETWEEN 0 AND 1800000000
    ) AS unexplained
    FROM {{timed_history}} AS click
    WHERE event_type = 'click' AND product_id IS NOT NULL AND t IS NOT NULL
)
SELECT day, product_id, count(*) AS clicks, count(*) FILTER (unexplained) AS unmatched,
    unmatched / clicks AS unmatched_share, sum(if(unexplained, earned, 0.0)) AS unmatched_revenue
FROM clicked
GROUP BY day, product_id
