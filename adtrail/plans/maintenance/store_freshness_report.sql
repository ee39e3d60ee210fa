WITH records AS (
    SELECT make_timestamp(min(epoch_us(cell_ts))) AS written,
        CAST(epoch_us(date_trunc('millisecond', written)) // 1000 AS HUGEINT) - 32503680000000
            + TRY_CAST(regexp_extract(row_key, '#(-?[0-9]+)\z', 1) AS BIGINT) AS lag
    FROM store_cells
    GROUP BY row_key
)
SELECT date_trunc('hour', written) AS write_hour,
    count(*) AS records,
    count(*) FILTER (lag BETWEEN 0 AND 5000) AS fresh,
    count(*) FILTER (lag > 300000) AS stale,
    count(*) FILTER (lag IS NULL OR lag < 0) AS undated,
    fresh / nullif(count(*) - undated, 0) AS fresh_share
FROM records
GROUP BY write_hour
