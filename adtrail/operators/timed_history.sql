-- The history with each row's epoch microseconds, UTC day and finite revenue.
SELECT *,
    epoch_us(event_timestamp) AS t,
    CAST(make_timestamp(t) AS DATE) AS day,
    if(isfinite(revenue), revenue, 0.0) AS earned
FROM ad_history
