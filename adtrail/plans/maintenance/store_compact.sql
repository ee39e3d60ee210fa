SELECT row_key, column_family, qualifier, user_id, cell_value, make_timestamp(epoch_us(cell_ts)) AS cell_ts, seq,
    count(*) OVER cell AS versions
FROM (SELECT DISTINCT * FROM store_cells)
WINDOW cell AS (PARTITION BY row_key, column_family, qualifier)
QUALIFY row_number() OVER (cell ORDER BY cell_ts DESC, seq DESC) = 1
