SELECT seq, user_id, product_id, CAST(make_timestamp(t) AS DATE) AS day,
    row_number() OVER (PARTITION BY user_id, product_id, day ORDER BY seq) AS exposure
FROM {{timed_events}}
WHERE event_type = 'impression' AND t IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY exposure > 3
