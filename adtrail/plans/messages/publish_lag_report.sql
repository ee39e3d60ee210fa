WITH used AS (
    SELECT seq, date_trunc('hour', make_timestamp(epoch_us(publish_ts))) AS publish_hour,
        if(user_id_kind IN ('VARCHAR', 'BIGINT', 'UBIGINT'), user_id, NULL) AS sender,
        CAST(trunc(seconds * 1000) AS BIGINT) AS event_ms,
        epoch_us(publish_ts) // 1000 - event_ms AS delay
    FROM {{decoded_messages}}
    WHERE seconds >= 0 AND seconds < 253402300800
), flagged AS (
    SELECT *, sender IS NOT NULL AND max(event_ms) OVER (PARTITION BY sender ORDER BY seq) > event_ms AS overtaken
    FROM used
)
SELECT publish_hour, count(*) AS events, count(*) FILTER (delay > 300000) AS late,
    count(*) FILTER (overtaken) AS out_of_order,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_ms,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_ms
FROM flagged
GROUP BY publish_hour
