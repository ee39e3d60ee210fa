SELECT count(*) AS messages, CAST(coalesce(sum(octet_length(payload)), 0) AS BIGINT) AS payload_bytes,
    count(*) FILTER (outcome = 'invalid_utf8') AS invalid_utf8,
    count(*) FILTER (outcome = 'malformed_json') AS malformed_json,
    count(*) FILTER (outcome = 'not_object') AS not_object,
    count(*) FILTER (outcome = 'unkeyable') AS unkeyable,
    count(*) FILTER (outcome = 'keyed') AS keyed
FROM {{decoded_messages}}
