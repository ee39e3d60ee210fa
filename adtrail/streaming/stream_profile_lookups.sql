SELECT request_id, status, [record.row_key FOR record IN recent_events] AS row_keys,
    recent_events[1].product_id AS latest_product
FROM {{answered_requests}}
