-- The history rows that have a time, with the key under which the store should hold them.
SELECT *,
    coalesce(user_id, 'None') AS owner,
    owner || '#' || (32503680000000 - epoch_us(event_timestamp) // 1000) AS row_key
FROM ad_history
WHERE event_timestamp IS NOT NULL
