WITH events AS (FROM {{timed_history}} WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND t IS NOT NULL),
conversions AS (FROM events WHERE event_type = 'conversion'),
members AS (
    SELECT DISTINCT product_id, user_id, member_day AS day
    FROM (SELECT *, day + unnest([0, 1, 2, 3, 4, 5, 6]) AS member_day FROM events WHERE event_type = 'click') AS c
    WHERE NOT EXISTS (
        FROM conversions AS v
        WHERE v.user_id = c.user_id AND v.product_id = c.product_id AND v.t >= c.t AND v.day <= c.member_day
    )
), yesterday AS (
    SELECT product_id, user_id, day + 1 AS day FROM members
), changes AS (
    SELECT *, 'added' AS change FROM (FROM members EXCEPT FROM yesterday)
    UNION ALL
    SELECT product_id, user_id, day, coalesce(reason, 'expired')
    FROM (FROM yesterday EXCEPT FROM members)
    LEFT JOIN (SELECT DISTINCT product_id, user_id, day, 'converted' AS reason FROM conversions)
        USING (product_id, user_id, day)
)
SELECT product_id, user_id, day, change, coalesce(size, 0) AS audience_size
FROM changes LEFT JOIN (SELECT product_id, day, count(*) AS size FROM members GROUP BY ALL) USING (product_id, day)
WHERE day <= (SELECT max(day) FROM events)
