SELECT product_id, list(revenue ORDER BY revenue) AS revenues
FROM ad_history
WHERE event_type = 'click' AND product_id IS NOT NULL AND isfinite(revenue)
GROUP BY product_id
