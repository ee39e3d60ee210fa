-- Each record of the store with its visible values and its position among its user's keys.
SELECT user_id, row_key,
    arg_max(cell_value, (column_family, cell_ts, seq)) FILTER (qualifier = 'event_type') AS event_type,
    arg_max(cell_value, (column_family, cell_ts, seq)) FILTER (qualifier = 'product_id') AS product_id,
    arg_max(cell_value, (column_family, cell_ts, seq)) FILTER (qualifier = 'revenue') AS revenue,
    min(epoch_us(cell_ts)) AS first_write,
    max(epoch_us(cell_ts)) AS last_write,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY row_key) AS INTEGER) AS position
FROM store_cells
GROUP BY user_id, row_key
