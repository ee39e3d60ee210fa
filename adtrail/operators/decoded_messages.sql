-- Each message with its outcome, its typed fields, its cell texts and its row key.
WITH texts AS (
    SELECT *, CAST(make_timestamp(epoch_us(publish_ts)) AS DATE) AS publish_day, try(decode(payload)) AS body
    FROM ad_messages
), checked AS (
    -- json_valid lets NaN, Infinity and trailing commas pass, so those are looked for outside the strings.
    SELECT *, CASE
        WHEN body IS NULL THEN 'invalid_utf8'
        WHEN NOT json_valid(body) THEN 'malformed_json'
        WHEN regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
            THEN 'malformed_json'
        WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
    END AS problem
    FROM texts
), members AS (
    SELECT *,
        list_reverse(json_keys(if(problem IS NULL, body, '{}'))) AS names,
        list_reverse(json_type(if(problem IS NULL, body, '{}'), '$.*')) AS kinds,
        list_reverse(json_extract_string(if(problem IS NULL, body, '{}'), '$.*')) AS texts
    FROM checked
), fields AS (
    SELECT *,
        texts[list_position(names, 'event_id')] AS event_id,
        kinds[list_position(names, 'event_id')] AS event_id_kind,
        texts[list_position(names, 'user_id')] AS user_id,
        kinds[list_position(names, 'user_id')] AS user_id_kind,
        texts[list_position(names, 'event_type')] AS event_type,
        texts[list_position(names, 'product_id')] AS product_id,
        texts[list_position(names, 'revenue')] AS revenue_text,
        kinds[list_position(names, 'revenue')] AS revenue_kind,
        texts[list_position(names, 'event_timestamp')] AS time_text,
        kinds[list_position(names, 'event_timestamp')] AS time_kind,
        if(time_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(time_text AS DOUBLE), NULL) AS seconds,
        if(regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'),
           TRY_CAST(time_text || if(regexp_matches(time_text, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ),
           NULL) AS iso_time
    FROM members
)
SELECT *,
    coalesce(user_id, 'None') AS owner,
    make_timestamp(CASE
        WHEN seconds >= -62135596800 AND seconds < 253402300800 THEN CAST(round(seconds * 1e6) AS BIGINT)
        ELSE epoch_us(iso_time)
    END) AS event_time,
    if(revenue_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(revenue_text, '[+-]?(\d+\.?\d*|\.\d+)'),
       TRY_CAST(revenue_text AS DOUBLE), NULL) AS revenue,
    coalesce(event_type, if(list_contains(names, 'event_type'), 'None', '')) AS event_type_cell,
    coalesce(product_id, if(list_contains(names, 'product_id'), 'None', '')) AS product_id_cell,
    coalesce(revenue_text, if(list_contains(names, 'revenue'), 'None', '0.0')) AS revenue_cell,
    owner || '#' || TRY_CAST(32503680000000 - TRY_CAST(trunc(seconds * 1000) AS HUGEINT) AS BIGINT) AS row_key,
    coalesce(problem, if(row_key IS NULL, 'unkeyable', 'keyed')) AS outcome
FROM fields
