WITH RECURSIVE visits AS (
    SELECT DISTINCT user_id, product_id, floor(t / 1000000) AS slot FROM {{ad_contacts}} WHERE event_type = 'click'
), linked AS (
    SELECT one.user_id, other.user_id AS partner
    FROM visits AS one JOIN visits AS other USING (product_id, slot)
    WHERE one.user_id <> other.user_id
    GROUP BY ALL
    HAVING count(*) >= 3
), reached AS (
    SELECT user_id, user_id AS member FROM linked
    UNION
    SELECT reached.user_id, partner FROM reached JOIN linked ON linked.user_id = member
)
SELECT user_id, min(member) AS ring_id, count(*) AS ring_size, links
FROM reached JOIN (SELECT user_id, count(*) AS links FROM linked GROUP BY user_id) USING (user_id)
GROUP BY user_id, links
