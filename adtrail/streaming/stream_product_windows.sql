SELECT make_timestamp(CAST(floor(seconds) AS BIGINT) // 300 * 300000000) AS window_start, product_id,
    count(*) AS events,
    count(*) FILTER (event_type = 'impression') AS impressions,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'conversion') AS conversions,
    sum(if(isfinite(revenue), revenue, 0.0)) AS revenue
FROM {{decoded_messages}}
WHERE seconds >= 0 AND seconds < 253402300800
GROUP BY ALL
