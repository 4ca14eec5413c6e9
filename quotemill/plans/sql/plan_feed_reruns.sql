WITH days AS (
    SELECT CAST(unnest(generate_series(min(request_date), max(request_date), INTERVAL 1 DAY))
                AS DATE) AS request_date
    FROM feed_responses
),
tried AS (
    SELECT series_id, request_date,
           count(DISTINCT response_id) AS attempts,
           last(http_status ORDER BY fetched_at, response_id) AS last_status,
           count(*) FILTER (http_status = 200) AS answers
    FROM feed_responses
    GROUP BY series_id, request_date
)
SELECT s.series_id, d.request_date, coalesce(attempts, 0) AS attempts, last_status,
       strftime(d.request_date, '%d/%m/%Y') AS request_key,
       strftime(d.request_date, '%Y-%m-%d') AS folder_key
FROM price_series s
JOIN days d ON d.request_date >= s.start_date
LEFT JOIN tried t ON t.series_id = s.series_id AND t.request_date = d.request_date
WHERE coalesce(answers, 0) = 0
