WITH steps AS (
    SELECT *, list_position(['impression', 'click', 'conversion'], event_type) AS step FROM {{ad_contacts}}
), numbered AS (
    SELECT *, count(*) FILTER (step = 3) OVER (
        PARTITION BY user_id, product_id ORDER BY t, step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS journey
    FROM steps
), journeys AS (
    SELECT user_id, coalesce(list(event_type ORDER BY t, step) FILTER (step < 3), []) AS touches
    FROM numbered
    GROUP BY user_id, product_id, journey
    HAVING max(step) = 3
)
SELECT coalesce(array_to_string(touches[-5:], '>'), '') AS path, count(*) AS conversions,
    count(DISTINCT user_id) AS users, avg(len(touches)) AS mean_touches, count(*) / sum(count(*)) OVER () AS share
FROM journeys
GROUP BY path
