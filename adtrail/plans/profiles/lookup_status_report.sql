SELECT date_trunc('hour', make_timestamp(epoch_us(request_ts))) AS request_hour, count(*) AS requests,
    count(*) FILTER (status = 200) AS status_200,
    count(*) FILTER (status = 400) AS status_400,
    count(*) FILTER (status = 404) AS status_404,
    count(DISTINCT user_id) FILTER (status = 404) AS unknown_users,
    status_200 / nullif(status_200 + status_404, 0) AS hit_rate
FROM {{answered_requests}}
GROUP BY request_hour
