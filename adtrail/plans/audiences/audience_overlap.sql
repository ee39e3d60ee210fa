WITH edges AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS users FROM {{click_edges}})
SELECT a.product_id AS product_a, b.product_id AS product_b, a.users AS users_a, b.users AS users_b,
    count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS jaccard
FROM edges AS a JOIN edges AS b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.users, b.users
HAVING count(*) >= 2
