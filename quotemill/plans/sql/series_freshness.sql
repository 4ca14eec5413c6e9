WITH loads AS (
    SELECT *, date_diff('microsecond', CAST(quote_date AS TIMESTAMP), loaded_at) / 3.6e9 AS delay
    FROM quote_history
)
SELECT series_id,
       count(delay) AS row_count,
       max(quote_date) AS last_date,
       CAST((SELECT max(quote_date) FROM quote_history) - last_date AS INTEGER) AS days_behind,
       count(*) FILTER (delay >= 48) AS late_rows,
       median(delay) AS median_delay_hours,
       max(delay) AS max_delay_hours
FROM price_series
LEFT JOIN loads USING (series_id)
GROUP BY series_id
