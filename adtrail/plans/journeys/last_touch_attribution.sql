WITH contacts AS {{ad_contacts}},
looked_back AS (
    SELECT user_id, product_id, sale.t,
        max(other.t) FILTER (other.event_type = 'click' AND sale.t - other.t <= 168 * 3600000000) AS clicked,
        max(other.t) FILTER (other.event_type = 'impression' AND sale.t - other.t <= 24 * 3600000000) AS shown
    FROM contacts AS sale JOIN contacts AS other USING (user_id, product_id)
    WHERE sale.event_type = 'conversion' AND other.t <= sale.t
    GROUP BY user_id, product_id, sale.t
)
SELECT user_id, product_id, make_timestamp(t) AS converted_at,
    CASE WHEN clicked IS NOT NULL THEN 'click' WHEN shown IS NOT NULL THEN 'impression' ELSE 'none' END AS touch,
    make_timestamp(coalesce(clicked, shown)) AS touched_at, (t - coalesce(clicked, shown)) / 1e6 AS lag_seconds
FROM looked_back
