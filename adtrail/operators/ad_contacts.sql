-- The distinct impressions, clicks and conversions that have a user, a product and a time.
SELECT DISTINCT user_id, product_id, event_type, epoch_us(event_timestamp) AS t
FROM ad_history
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
    AND event_type IN ('impression', 'click', 'conversion')
