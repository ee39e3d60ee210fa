SELECT product_id, event_type, count(*) AS events, count(DISTINCT user_id) AS reach
FROM ad_history
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IN ('impression', 'click', 'conversion')
GROUP BY product_id, event_type
