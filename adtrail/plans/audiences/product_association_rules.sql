WITH edges AS {{click_edges}},
sizes AS (SELECT count(DISTINCT user_id) AS total, greatest(3, ceil(total / 200)) AS support FROM edges),
pairs AS (
    SELECT a.user_id, [a.product_id, b.product_id] AS products
    FROM edges AS a JOIN edges AS b ON a.user_id = b.user_id AND a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY products) >= (SELECT support FROM sizes)
), frequent AS (
    SELECT products, count(*) AS baskets
    FROM (
        SELECT [product_id] AS products FROM edges
        UNION ALL
        SELECT products FROM pairs
        UNION ALL
        SELECT list_append(products, product_id) FROM pairs JOIN edges USING (user_id) WHERE product_id > products[2]
    )
    GROUP BY products
    HAVING count(*) >= (SELECT support FROM sizes)
), rules AS (
    SELECT [product FOR product IN products IF product <> consequent] AS antecedent, consequent, baskets
    FROM (SELECT *, unnest(products) AS consequent FROM frequent)
)
SELECT antecedent, consequent, rules.baskets, rules.baskets / premise.baskets AS confidence,
    confidence * (SELECT total FROM sizes) / outcome.baskets AS lift
FROM rules
JOIN frequent AS premise ON premise.products = antecedent
JOIN frequent AS outcome ON outcome.products = [consequent]
WHERE 5 * rules.baskets >= premise.baskets
