WITH records AS (
    SELECT row_key, row_number() OVER (ORDER BY row_key) AS place,
        arg_max(cell_value, (column_family, cell_ts, seq)) FILTER (qualifier = 'event_type') AS event_type,
        arg_max(cell_value, (column_family, cell_ts, seq)) FILTER (qualifier = 'product_id') AS product_id,
        arg_max(cell_value, (column_family, cell_ts, seq)) FILTER (qualifier = 'revenue') AS revenue
    FROM store_cells
    GROUP BY row_key
), starts AS (
    SELECT request_id, start_key, place AS first_place, unnest([1, 2, 3, 4, 5]) AS position
    FROM (SELECT request_id, user_id || '#' AS start_key FROM profile_requests WHERE user_id <> '')
    ASOF JOIN records ON start_key <= row_key
)
SELECT request_id, position, row_key, event_type, product_id, revenue, NOT starts_with(row_key, start_key) AS is_foreign
FROM starts JOIN records ON place = first_place + position - 1
