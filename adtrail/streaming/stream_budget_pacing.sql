WITH budgets AS (
    SELECT product_id, day, sum(CAST(CAST(budget AS VARCHAR) AS DECIMAL(26, 4))) AS budget
    FROM product_budgets
    WHERE isfinite(budget) AND budget >= 0
    GROUP BY ALL
), spending AS (
    SELECT product_id, CAST(make_timestamp(t) AS DATE) AS day, seq,
        sum(CAST(CAST(revenue AS VARCHAR) AS DECIMAL(26, 4))) OVER account AS spend, count(*) OVER account AS clicks
    FROM {{timed_events}}
    WHERE event_type = 'click' AND isfinite(revenue)
    WINDOW account AS (PARTITION BY product_id, CAST(make_timestamp(t) AS DATE) ORDER BY seq)
)
SELECT product_id, day, seq, CAST(budget AS DOUBLE) AS budget, CAST(spend AS DOUBLE) AS spend, clicks
FROM spending JOIN budgets USING (product_id, day)
WHERE spending.spend > budgets.budget
QUALIFY seq = min(seq) OVER (PARTITION BY product_id, day)
