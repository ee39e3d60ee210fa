-- Each request with its status and, if that is 200, its user's five newest records.
SELECT request_id, user_id, request_ts, event_count, recent_events,
    CASE WHEN coalesce(user_id, '') = '' THEN 400 WHEN event_count IS NULL THEN 404 ELSE 200 END AS status
FROM profile_requests
LEFT JOIN (
    SELECT user_id, count(*) AS event_count,
        list(struct_pack(row_key, event_type, product_id, revenue) ORDER BY row_key) AS recent_events
    FROM {{store_records}}
    WHERE position <= 5 AND user_id <> ''
    GROUP BY user_id
) USING (user_id)
