WITH accepted AS (
    SELECT *, row_key IS NOT NULL AND seq = max(seq) OVER (PARTITION BY row_key) AS wins
    FROM {{decoded_messages}}
    WHERE problem IS NULL
)
SELECT owner AS user_id, count(*) AS history_rows, count(*) FILTER (wins) AS store_records,
    count(*) FILTER (wins AND event_type_cell = 'click') AS store_clicks
FROM accepted
GROUP BY owner
