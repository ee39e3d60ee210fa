SELECT user_id, count(*) FILTER (kept) AS kept_records, count(*) FILTER (NOT kept) AS dropped_records,
    max(row_key) FILTER (kept) AS last_kept_key
FROM (SELECT *, position <= 5 OR last_write >= max(last_write) OVER () - 72 * 3600000000 AS kept FROM {{store_records}})
GROUP BY user_id
