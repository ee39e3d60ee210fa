WITH stored AS (
    SELECT user_id, row_key,
        arg_max(cell_value, (cell_ts, seq)) FILTER (qualifier = 'event_type') AS event_type,
        arg_max(cell_value, (cell_ts, seq)) FILTER (qualifier = 'product_id') AS product_id,
        arg_max(cell_value, (cell_ts, seq)) FILTER (qualifier = 'revenue') AS revenue
    FROM store_cells
    WHERE column_family = 'event_data'
    GROUP BY user_id, row_key
), written AS (
    SELECT owner AS user_id, row_key, event_type_cell, product_id_cell, revenue_cell
    FROM {{decoded_messages}}
    WHERE outcome = 'keyed'
    QUALIFY seq = max(seq) OVER (PARTITION BY row_key)
)
SELECT user_id, row_key,
    coalesce(event_type_cell, event_type) AS event_type,
    coalesce(product_id_cell, product_id) AS product_id,
    coalesce(revenue_cell, revenue) AS revenue,
    CASE WHEN stored.row_key IS NULL THEN 'inserted' WHEN written.row_key IS NULL THEN 'kept' ELSE 'updated' END
        AS change
FROM stored FULL JOIN written USING (user_id, row_key)
