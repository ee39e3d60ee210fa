SELECT day, CAST(sum(copies) AS BIGINT) AS rows_before, count(*) AS rows_after, sum(earned) AS revenue_after,
    sum((copies - 1) * earned) AS revenue_removed
FROM (SELECT *, count(*) AS copies FROM {{timed_history}} GROUP BY ALL)
GROUP BY day
