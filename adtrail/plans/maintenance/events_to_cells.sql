SELECT seq, unnest(['event_type', 'product_id', 'revenue']) AS qualifier, owner AS user_id, row_key,
    'event_data' AS column_family,
    unnest([coalesce(event_type, ''), coalesce(product_id, ''), coalesce(CAST(revenue AS VARCHAR), '0.0')])
        AS cell_value
FROM {{timed_events}}
WHERE row_key IS NOT NULL
