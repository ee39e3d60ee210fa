SELECT row_key, column_family, qualifier, make_timestamp(epoch_us(cell_ts)) AS cell_ts, seq,
    lag(cell_value) OVER cell AS old_value, cell_value AS new_value, lead(seq) OVER cell IS NULL AS is_current
FROM (SELECT DISTINCT * FROM store_cells)
WINDOW cell AS (PARTITION BY row_key, column_family, qualifier ORDER BY cell_ts, seq)
QUALIFY old_value <> new_value
