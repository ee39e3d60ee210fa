WITH seen AS (
    SELECT request_id, row_key,
        arg_max(cell_value, (column_family, cell_ts, seq)) FILTER (qualifier = 'event_type') AS event_type,
        arg_max(cell_value, (column_family, cell_ts, seq)) FILTER (qualifier = 'product_id') AS product_id,
        arg_max(cell_value, (column_family, cell_ts, seq)) FILTER (qualifier = 'revenue') AS revenue
    FROM profile_requests JOIN store_cells USING (user_id)
    WHERE user_id <> '' AND cell_ts <= request_ts
    GROUP BY request_id, row_key
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY row_key) <= 5
), pages AS (
    SELECT request_id, list(struct_pack(row_key, event_type, product_id, revenue) ORDER BY row_key) AS recent_events
    FROM seen
    GROUP BY request_id
)
SELECT request_id,
    CASE WHEN coalesce(user_id, '') = '' THEN 400 WHEN recent_events IS NULL THEN 404 ELSE 200 END AS status,
    recent_events
FROM profile_requests LEFT JOIN pages USING (request_id)
