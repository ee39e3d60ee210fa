SELECT event_type, count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq, sum(earned) AS revenue
FROM {{timed_events}}
GROUP BY event_type
