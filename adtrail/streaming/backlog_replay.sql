SELECT publish_day, count(*) AS messages,
    count(*) FILTER (too_old) AS expired,
    count(*) FILTER (NOT too_old AND problem IS NOT NULL) AS rejected,
    count(*) FILTER (NOT too_old AND problem IS NULL) AS history_rows,
    count(*) FILTER (NOT too_old AND outcome = 'keyed') AS store_writes
FROM (
    SELECT *, max(epoch_us(publish_ts)) OVER () - epoch_us(publish_ts) > 604800000000 AS too_old
    FROM {{decoded_messages}}
)
GROUP BY publish_day
