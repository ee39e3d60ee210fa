WITH counts AS (
    SELECT make_timestamp((CAST(floor(t / 900000000) AS BIGINT) - back) * 900000000) AS window_start, product_id,
        count(*) AS clicks
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM {{timed_events}})
    WHERE event_type = 'click' AND t IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT window_start,
    CAST(row_number() OVER (PARTITION BY window_start ORDER BY clicks DESC, product_id) AS INTEGER) AS position,
    product_id, clicks, CAST(sum(clicks) OVER (PARTITION BY window_start) AS BIGINT) AS window_clicks
FROM counts
QUALIFY position <= 3
