SELECT request_id, user_id, status, event_count, recent_events FROM {{answered_requests}}
