WITH active AS (
    SELECT DISTINCT user_id, day AS seen, min(day) OVER (PARTITION BY user_id) AS first_seen
    FROM {{timed_history}}
    WHERE user_id IS NOT NULL AND day IS NOT NULL
)
SELECT day, count(*) FILTER (seen = day) AS daily_users, count(DISTINCT user_id) AS weekly_users,
    count(*) FILTER (first_seen = day) AS new_users, daily_users / weekly_users AS stickiness
FROM (SELECT DISTINCT seen AS day FROM active) JOIN active ON seen BETWEEN day - 6 AND day
GROUP BY day
