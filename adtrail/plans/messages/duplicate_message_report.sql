SELECT event_id, count(*) AS copies, count(DISTINCT payload) AS variants, min(seq) AS first_seq, max(seq) AS last_seq,
    (max(epoch_us(publish_ts)) - min(epoch_us(publish_ts))) / 1e6 AS spread_seconds
FROM {{decoded_messages}}
WHERE event_id_kind = 'VARCHAR'
GROUP BY event_id
HAVING count(*) > 1
