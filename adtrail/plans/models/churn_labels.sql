-- The users active in the two weeks before the default cutoff, and whether they stayed away in the week from it.
SELECT user_id, count(DISTINCT day) FILTER (day < DATE '2025-03-24') AS active_days,
    max(day) < DATE '2025-03-24' AS churned
FROM {{timed_history}}
WHERE user_id IS NOT NULL AND day - DATE '2025-03-24' BETWEEN -14 AND 6
GROUP BY user_id
HAVING active_days > 0
