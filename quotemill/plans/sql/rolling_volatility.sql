SELECT series_id, quote_date, daily_return,
       CASE WHEN count(daily_return) OVER span = 30 THEN stddev_samp(daily_return) OVER span END
           AS volatility
FROM {{returns of quote_history}}
WINDOW span AS (PARTITION BY series_id ORDER BY quote_date ROWS 29 PRECEDING)
