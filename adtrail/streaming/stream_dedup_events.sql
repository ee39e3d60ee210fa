SELECT seq, event_id, user_id, event_type, product_id, if(isfinite(revenue), revenue, NULL) AS revenue
FROM ad_events
QUALIFY event_id IS NULL OR seq = min(seq) OVER (PARTITION BY event_id)
