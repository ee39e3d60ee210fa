SELECT user_id, row_key, list(struct_pack(qualifier, cell_value) ORDER BY qualifier) AS fields,
    make_timestamp(max(written)) AS last_written
FROM (
    SELECT user_id, row_key, qualifier, arg_max(cell_value, (column_family, cell_ts, seq)) AS cell_value,
        max(epoch_us(cell_ts)) AS written
    FROM store_cells
    GROUP BY user_id, row_key, qualifier
)
GROUP BY user_id, row_key
