WITH accepted AS (FROM {{decoded_messages}} WHERE problem IS NULL)
SELECT 'history' AS sink, user_id, event_type, product_id, event_time, revenue, NULL AS row_key, NULL AS revenue_text
FROM accepted
UNION ALL
SELECT 'store', owner, event_type_cell, product_id_cell, NULL, NULL, row_key, revenue_cell
FROM accepted
WHERE row_key IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY row_key)
