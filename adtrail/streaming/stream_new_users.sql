SELECT user_id, seq AS first_seq, event_type, product_id
FROM ad_events ANTI JOIN ad_history USING (user_id)
WHERE user_id IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY user_id)
