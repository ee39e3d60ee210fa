-- The distinct pairs of a user and a product that they clicked.
SELECT DISTINCT user_id, product_id
FROM ad_history
WHERE event_type = 'click' AND user_id IS NOT NULL AND product_id IS NOT NULL
