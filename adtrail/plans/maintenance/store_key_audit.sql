WITH decoded AS (
    SELECT *, substr(row_key, length(user_id) + 2) AS rest,
        if(starts_with(row_key, user_id || '#') AND regexp_full_match(rest, '-?[0-9]{1,18}'),
           TRY_CAST(rest AS BIGINT), NULL) AS suffix,
        32503680000000 - suffix AS event_ms,
        CAST(event_ms AS HUGEINT) * 1000 - first_write AS ahead
    FROM {{store_records}}
)
SELECT user_id, row_key,
    CASE
        WHEN suffix IS NULL THEN 'malformed'
        WHEN suffix < 0 THEN 'negative_suffix'
        WHEN ahead > 300000000 THEN 'future'
        WHEN ahead < -365 * 86400000000 THEN 'ancient'
    END AS issue,
    event_ms, make_timestamp(first_write) AS first_written, position <= 5 AS in_profile
FROM decoded
WHERE issue IS NOT NULL
