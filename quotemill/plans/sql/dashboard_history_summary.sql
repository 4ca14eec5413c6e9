SELECT series_id,
       round_even(min(buy_price) * 100, 0) / 100 AS min_buy_price,
       round_even(max(buy_price) * 100, 0) / 100 AS max_buy_price,
       round_even(avg(buy_price) * 100, 0) / 100 AS avg_buy_price,
       round_even(stddev_samp(buy_price) * 100, 0) / 100 AS volatility,
       min(quote_date) AS first_date,
       max(quote_date) AS last_date
FROM {{quotes of quote_history}}
GROUP BY series_id
