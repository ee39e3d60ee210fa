WITH instants AS (SELECT t, count(*) AS copies FROM {{timed_history}} WHERE t IS NOT NULL GROUP BY t)
SELECT make_timestamp(t) AS gap_start, make_timestamp(lead(t) OVER in_time) AS gap_end,
    (lead(t) OVER in_time - t) / 1e6 AS gap_seconds, CAST(sum(copies) OVER in_time AS BIGINT) AS rows_before
FROM instants
WINDOW in_time AS (ORDER BY t)
QUALIFY gap_seconds > 300
