SELECT seq, event_id, user_id, event_type, product_id, seconds AS event_timestamp, revenue,
    [name FOR name IN expected IF NOT list_contains(names, name)] AS absent_fields,
    list_sort(list_distinct([name FOR name IN names IF NOT list_contains(expected, name)])) AS extra_fields
FROM (
    SELECT *, ['event_id', 'event_timestamp', 'event_type', 'product_id', 'revenue', 'user_id'] AS expected
    FROM {{decoded_messages}}
)
WHERE problem IS NULL
