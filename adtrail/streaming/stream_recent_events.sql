SELECT owner AS user_id, CAST(row_number() OVER (PARTITION BY owner ORDER BY row_key) AS INTEGER) AS position,
    row_key, seq, coalesce(event_type, '') AS event_type, coalesce(product_id, '') AS product_id
FROM (FROM {{timed_events}} WHERE row_key IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY row_key))
QUALIFY position <= 5
