WITH counts AS (
    SELECT count(*) AS total,
        count(*) FILTER (regexp_full_match(user_id, 'user_[0-9]+') IS NOT TRUE) AS bad_user,
        count(*) FILTER ((event_type IN ('impression', 'click', 'conversion')) IS NOT TRUE) AS bad_type,
        count(*) FILTER (regexp_full_match(product_id, 'PROD-[A-Z]+') IS NOT TRUE) AS bad_product,
        count(*) FILTER (event_timestamp IS NULL) AS missing_time,
        count(*) FILTER (revenue IS NULL) AS missing_revenue,
        count(*) FILTER (event_type = 'click' AND revenue NOT BETWEEN 0.01 AND 1.5) AS click_revenue,
        count(*) FILTER (event_type IN ('impression', 'conversion') AND revenue <> 0) AS unearned_revenue
    FROM ad_history
)
SELECT rule, violations, violations / nullif(total, 0) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total)) INTO NAME rule VALUE violations)
