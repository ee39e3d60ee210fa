WITH keys AS (
    SELECT CAST(make_timestamp(min(epoch_us(event_timestamp)) // 1000 * 1000) AS DATE) AS day, count(*) AS sharing
    FROM (SELECT DISTINCT * FROM {{keyed_history}})
    GROUP BY row_key
)
SELECT day,
    CAST(sum(sharing) AS BIGINT) AS events,
    count(*) AS row_keys,
    count(*) FILTER (sharing > 1) AS shared_keys,
    CAST(sum(sharing - 1) AS BIGINT) AS hidden_events
FROM keys
GROUP BY day
