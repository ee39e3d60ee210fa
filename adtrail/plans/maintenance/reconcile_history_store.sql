WITH stored AS (
    SELECT row_key,
        arg_max(cell_value, (cell_ts, seq)) FILTER (qualifier = 'event_type') AS event_type,
        arg_max(cell_value, (cell_ts, seq)) FILTER (qualifier = 'product_id') AS product_id,
        arg_max(cell_value, (cell_ts, seq)) FILTER (qualifier = 'revenue') AS revenue
    FROM store_cells
    WHERE column_family = 'event_data'
    GROUP BY row_key
), compared AS (
    SELECT coalesce(h.row_key, s.row_key) AS either_key, count(h.row_key) > 0 AS in_history,
        count(s.row_key) > 0 AS in_store,
        count(*) FILTER (
            (h.event_type IS NULL OR h.event_type = s.event_type)
            AND (h.product_id IS NULL OR h.product_id = s.product_id)
            AND (h.revenue IS NULL OR h.revenue = TRY_CAST(s.revenue AS DOUBLE))
        ) > 0 AS agrees
    FROM {{keyed_history}} AS h FULL JOIN stored AS s ON h.row_key = s.row_key
    GROUP BY either_key
), dated AS (
    SELECT *, 32503680000000 - TRY_CAST(regexp_extract(either_key, '#(-?[0-9]+)$', 1) AS HUGEINT) AS millis
    FROM compared
)
SELECT
    CASE WHEN millis >= -62135596800000 AND millis < 253402300800000
        THEN CAST(make_timestamp(CAST(millis * 1000 AS BIGINT)) AS DATE) END AS day,
    count(*) FILTER (in_history AND in_store AND agrees) AS matched,
    count(*) FILTER (in_history AND in_store AND NOT agrees) AS differing,
    count(*) FILTER (NOT in_store) AS history_only,
    count(*) FILTER (NOT in_history) AS store_only
FROM dated
GROUP BY day
