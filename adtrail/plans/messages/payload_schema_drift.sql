WITH members AS (
    SELECT seq, publish_day, accepted, unnest(names) AS field_name, unnest(kinds) AS kind,
        generate_subscripts(names, 1) AS from_end
    FROM (
        SELECT *, count(*) OVER (PARTITION BY publish_day) AS accepted FROM {{decoded_messages}} WHERE problem IS NULL
    )
), winners AS (
    SELECT *, CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(coalesce(kind, 'null')) END AS json_type
    FROM members
    QUALIFY from_end = min(from_end) OVER (PARTITION BY seq, field_name)
)
SELECT publish_day, field_name, json_type, count(*) AS messages, count(*) / accepted AS share,
    min(publish_day) OVER (PARTITION BY field_name, json_type) AS first_day
FROM winners
GROUP BY publish_day, field_name, json_type, accepted
