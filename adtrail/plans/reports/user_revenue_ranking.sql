WITH users AS (
    SELECT user_id, round(sum(earned), 4) AS revenue FROM {{timed_history}} WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, revenue, row_number() OVER best AS position,
    CAST(10 * (position - 1) // count(*) OVER () + 1 AS INTEGER) AS decile,
    if(round(sum(revenue) OVER (), 4) > 0, sum(revenue) OVER best / sum(revenue) OVER (), NULL) AS cumulative_share
FROM users
WINDOW best AS (ORDER BY revenue DESC, user_id)
