-- What each user clicked or converted on, before the default cutoff and from then on.
SELECT DISTINCT user_id, product_id, t >= epoch_us(DATE '2025-03-24') AS is_later
FROM {{ad_contacts}}
WHERE event_type <> 'impression'
