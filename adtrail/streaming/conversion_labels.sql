-- Each click among the producers' events, and whether a conversion followed within an hour.
SELECT seq, EXISTS (
    FROM {{timed_events}} sale
    WHERE sale.event_type = 'conversion' AND sale.user_id = click.user_id AND sale.product_id = click.product_id
        AND sale.t - click.t BETWEEN 0 AND 3600000000
) AS converted
FROM {{timed_events}} click
WHERE event_type = 'click' AND user_id IS NOT NULL AND product_id IS NOT NULL AND t IS NOT NULL
ORDER BY seq
