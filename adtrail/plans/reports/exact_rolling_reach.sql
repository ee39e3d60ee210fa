WITH seen AS (
    SELECT DISTINCT product_id, user_id, day AS seen_on
    FROM {{timed_history}}
    WHERE user_id IS NOT NULL AND day IS NOT NULL
)
SELECT product_id, day,
    count(DISTINCT user_id) FILTER (seen_on = day) AS reach_1d,
    count(DISTINCT user_id) FILTER (seen_on >= day - 6) AS reach_7d,
    count(DISTINCT user_id) AS reach_to_date
FROM (SELECT DISTINCT product_id, seen_on AS day FROM seen)
JOIN seen USING (product_id)
WHERE seen_on <= day
GROUP BY product_id, day
