WITH contacts AS {{ad_contacts}},
seen AS (SELECT user_id, product_id, min(t) AS since FROM contacts WHERE event_type = 'impression' GROUP BY ALL),
clicked AS (
    SELECT user_id, product_id, min(t) AS since
    FROM contacts JOIN seen USING (user_id, product_id)
    WHERE event_type = 'click' AND t >= seen.since
    GROUP BY ALL
), converted AS (
    SELECT user_id, product_id, min(t) AS since
    FROM contacts JOIN clicked USING (user_id, product_id)
    WHERE event_type = 'conversion' AND t >= clicked.since
    GROUP BY ALL
)
SELECT product_id, count(*) AS seen_users, count(clicked.since) AS clicked_users,
    count(converted.since) AS converted_users, clicked_users / seen_users AS click_rate,
    converted_users / nullif(clicked_users, 0) AS conversion_rate
FROM seen LEFT JOIN clicked USING (user_id, product_id) LEFT JOIN converted USING (user_id, product_id)
GROUP BY product_id
