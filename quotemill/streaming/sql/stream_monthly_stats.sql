SELECT series_id, CAST(date_trunc('month', quote_date) AS DATE) AS month_start,
       count(*) AS day_count,
       avg(buy_price) AS avg_buy_price, avg(sell_price) AS avg_sell_price,
       min(buy_price) AS min_buy_price, max(buy_price) AS max_buy_price,
       CASE WHEN min_buy_price < max_buy_price THEN stddev_pop(buy_price) ELSE 0 END AS volatility
FROM {{quotes of quote_history}}
GROUP BY series_id, month_start
