SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS interval_start,
       count(*) AS responses,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status <> 200) AS http_errors,
       (timeouts + http_errors) / responses AS failure_share
FROM (SELECT DISTINCT response_id, fetched_at, http_status FROM feed_responses)
GROUP BY interval_start
