SELECT CAST(grouping(day, product_id, event_type) AS INTEGER) AS level, day, product_id, event_type,
    count(*) AS events, count(DISTINCT user_id) AS users, sum(earned) AS revenue
FROM {{timed_history}}
GROUP BY CUBE (day, product_id, event_type)
HAVING count(*) > 0
