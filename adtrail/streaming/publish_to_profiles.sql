WITH events AS {{timed_events}},
records AS (
    SELECT owner, row_key, coalesce(event_type, 'None') AS event_type, coalesce(product_id, 'None') AS product_id,
        if(isfinite(revenue), CAST(revenue AS VARCHAR), 'None') AS revenue
    FROM events
    WHERE row_key IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY row_key)
), pages AS (
    SELECT owner, list(struct_pack(row_key, event_type, product_id, revenue) ORDER BY row_key)[:5] AS page
    FROM records
    GROUP BY owner
)
SELECT owner AS user_id, history_rows, coalesce(len(page), 0) AS event_count, coalesce(page, []) AS recent_events
FROM (SELECT owner, count(*) AS history_rows FROM events GROUP BY owner) LEFT JOIN pages USING (owner)
