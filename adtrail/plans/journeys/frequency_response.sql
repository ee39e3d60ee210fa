WITH contacts AS {{ad_contacts}},
shown AS (
    SELECT *, row_number() OVER pair AS number, lead(t) OVER pair AS next_shown
    FROM contacts
    WHERE event_type = 'impression'
    WINDOW pair AS (PARTITION BY user_id, product_id ORDER BY t)
), answered AS (
    SELECT *, EXISTS (
        FROM contacts AS click
        WHERE click.event_type = 'click' AND click.user_id = shown.user_id AND click.product_id = shown.product_id
            AND click.t - shown.t BETWEEN 0 AND 300000000 AND (click.t < next_shown OR next_shown IS NULL)
    ) AS was_clicked
    FROM shown
)
SELECT product_id, CAST(least(number, 10) AS INTEGER) AS frequency, count(*) AS exposures,
    count(DISTINCT user_id) AS users, count(*) FILTER (was_clicked) AS clicked, clicked / exposures AS click_rate
FROM answered
GROUP BY product_id, frequency
