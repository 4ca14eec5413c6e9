SELECT series_id, grain, CAST(date_trunc(grain, quote_date) AS DATE) AS period_start,
       count(*) AS day_count,
       arg_min(buy_price, quote_date) AS open_price,
       arg_max(buy_price, quote_date) AS close_price,
       min(buy_price) AS min_price, max(buy_price) AS max_price, avg(buy_price) AS avg_price,
       CASE WHEN min_price < max_price THEN stddev_pop(buy_price) ELSE 0 END AS volatility
FROM (SELECT *, unnest(['week', 'quarter', 'year']) AS grain FROM {{quotes of quote_history}})
GROUP BY series_id, grain, period_start
