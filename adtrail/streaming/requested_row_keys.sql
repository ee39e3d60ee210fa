-- Each requested user's five least keys among the stored cells and the producers' events.
WITH keys AS (
    SELECT user_id, row_key FROM store_cells
    UNION
    SELECT owner, row_key FROM {{timed_events}} WHERE row_key IS NOT NULL
), pages AS (
    SELECT user_id, list(row_key ORDER BY row_key)[:5] AS page FROM keys GROUP BY user_id
)
SELECT user_id, coalesce(page, []) AS row_keys
FROM (SELECT DISTINCT user_id FROM profile_requests WHERE user_id != '') LEFT JOIN pages USING (user_id)
