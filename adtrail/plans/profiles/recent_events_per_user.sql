SELECT user_id, position, row_key, event_type, product_id, revenue FROM {{store_records}} WHERE position <= 5
