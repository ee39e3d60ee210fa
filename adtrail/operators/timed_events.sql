-- The producers' events with their epoch microseconds, finite revenue and row key.
SELECT *,
    CASE WHEN event_timestamp >= -62135596800 AND event_timestamp < 253402300800
        THEN CAST(round(event_timestamp * 1e6) AS BIGINT) END AS t,
    if(isfinite(revenue), revenue, 0.0) AS earned,
    coalesce(user_id, 'None') AS owner,
    owner || '#' || TRY_CAST(32503680000000 - TRY_CAST(trunc(event_timestamp * 1000) AS HUGEINT) AS BIGINT) AS row_key
FROM ad_events
