SELECT series_id, quote_date, buy_price,
       lag(buy_price, 1) OVER by_date AS lag1,
       lag(buy_price, 7) OVER by_date AS lag7,
       avg(buy_price) OVER (by_date ROWS 6 PRECEDING) AS rolling_mean7
FROM {{quotes of recent_quotes}}
WINDOW by_date AS (PARTITION BY series_id ORDER BY quote_date)
QUALIFY lag7 IS NOT NULL
