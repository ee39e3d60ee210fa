WITH counts AS (
    SELECT product_id, day, date_trunc('hour', make_timestamp(t)) AS hour_start, count(*) AS events
    FROM {{timed_history}}
    WHERE product_id IS NOT NULL AND t IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *,
        (SELECT count(DISTINCT day) FROM counts WHERE day BETWEEN this.day - 7 AND this.day - 1) AS day_count,
        (SELECT coalesce(sum(events), 0) FROM counts
         WHERE product_id = this.product_id AND hour(hour_start) = hour(this.hour_start)
            AND day BETWEEN this.day - 7 AND this.day - 1) AS earlier
    FROM counts AS this
)
SELECT product_id, hour_start, events, if(day_count >= 3, earlier / day_count, NULL) AS baseline,
    day_count >= 3 AND events >= 10 AND events * day_count > 3 * earlier AS is_spike
FROM compared
