WITH loads AS (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS recent
    FROM (SELECT DISTINCT * FROM {{timed_history}} WHERE event_type = 'click' AND user_id IS NOT NULL AND t IS NOT NULL)
)
SELECT user_id, count(*) AS clicks, count(*) FILTER (recent >= 10) AS burst_clicks, max(recent) AS peak_load,
    make_timestamp(min(t) FILTER (recent >= 10)) AS first_burst, sum(earned) FILTER (recent >= 10) AS burst_revenue
FROM loads
GROUP BY user_id
HAVING peak_load >= 10
