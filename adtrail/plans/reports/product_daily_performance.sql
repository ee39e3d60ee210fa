SELECT day, product_id, count(*) AS events,
    count(*) FILTER (event_type = 'impression') AS impressions,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'conversion') AS conversions,
    count(DISTINCT user_id) AS users,
    sum(earned) AS revenue,
    clicks / nullif(impressions, 0) AS click_rate,
    conversions / nullif(clicks, 0) AS conversion_rate,
    1000 * sum(earned) / nullif(impressions, 0) AS revenue_per_mille
FROM {{timed_history}}
GROUP BY day, product_id
