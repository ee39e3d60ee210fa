-- Each distinct impression, and whether a click followed within five minutes.
SELECT user_id, product_id, make_timestamp(t) AS shown_at, EXISTS (
    FROM {{ad_contacts}} click
    WHERE click.event_type = 'click' AND click.user_id = shown.user_id AND click.product_id = shown.product_id
        AND click.t - shown.t BETWEEN 0 AND 300000000
) AS clicked
FROM {{ad_contacts}} shown
WHERE event_type = 'impression'
