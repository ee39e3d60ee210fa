WITH events AS (FROM {{timed_events}} WHERE t IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT click.seq AS click_seq, click.user_id, click.product_id, sale.seq AS conversion_seq,
    (sale.t - click.t) / 1e6 AS lag_seconds
FROM (FROM events WHERE event_type = 'click') AS click
LEFT JOIN (FROM events WHERE event_type = 'conversion') AS sale
    ON sale.user_id = click.user_id AND sale.product_id = click.product_id AND sale.t - click.t BETWEEN 0 AND 3600000000
QUALIFY row_number() OVER (PARTITION BY click.seq ORDER BY sale.t, sale.seq) = 1
