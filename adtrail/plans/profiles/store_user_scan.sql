SELECT position, user_id, row_key, event_type, product_id, revenue
FROM {{store_records}}
WHERE position <= 5 AND user_id = (
    SELECT user_id FROM profile_requests WHERE user_id <> '' GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
)
