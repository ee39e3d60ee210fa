SELECT user_id, event_type, product_id, make_timestamp(t) AS event_time, if(isfinite(revenue), revenue, NULL) AS revenue
FROM {{timed_events}}
