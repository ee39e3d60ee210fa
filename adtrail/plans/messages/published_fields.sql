-- The producers' events as a message carries them: JSON has no NaN or infinity.
SELECT seq, event_id, user_id, event_type, product_id,
    if(isfinite(event_timestamp), event_timestamp, NULL) AS event_timestamp,
    if(isfinite(revenue), revenue, NULL) AS revenue
FROM ad_events
