-- Each product's events on the seven days from the default cutoff, and a week earlier.
SELECT product_id, DATE '2025-03-24' + CAST(ahead AS INTEGER) AS forecast_day,
    count(*) FILTER (since_cutoff = ahead) AS actual,
    count(*) FILTER (since_cutoff = ahead - 7) AS last_week
FROM (
    SELECT product_id, day - DATE '2025-03-24' AS since_cutoff, unnest(range(7)) AS ahead
    FROM {{timed_history}}
    WHERE product_id IS NOT NULL
)
GROUP BY product_id, ahead
HAVING bool_or(since_cutoff BETWEEN -21 AND -1)
