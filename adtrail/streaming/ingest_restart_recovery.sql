SELECT owner AS user_id, count(*) AS history_rows, count(DISTINCT row_key) AS store_records, min(row_key) AS first_key
FROM {{decoded_messages}}
WHERE problem IS NULL
GROUP BY owner
