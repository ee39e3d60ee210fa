WITH contacts AS {{ad_contacts}},
contacted AS (FROM contacts WHERE event_type <> 'conversion'),
shares AS (
    SELECT contacted.*, 1 / count(*) OVER (PARTITION BY sale.user_id, sale.product_id, sale.t) AS part
    FROM contacts AS sale
    JOIN contacted ON contacted.user_id = sale.user_id AND sale.t - contacted.t BETWEEN 0 AND 86400000000
    WHERE sale.event_type = 'conversion'
), credits AS (
    SELECT user_id, product_id, event_type, t, sum(part) AS earned FROM shares GROUP BY ALL
)
SELECT product_id, event_type, count(*) AS touches, count(earned) AS credited_touches,
    coalesce(sum(earned), 0) AS credit
FROM contacted LEFT JOIN credits USING (user_id, product_id, event_type, t)
GROUP BY product_id, event_type
