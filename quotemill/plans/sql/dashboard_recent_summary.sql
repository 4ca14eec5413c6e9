SELECT series_id, series_name, count(buy_price) AS day_count,
       round_even(avg(buy_price) * 100, 0) / 100 AS avg_buy_price
FROM price_series
FULL JOIN {{quotes of recent_quotes}} USING (series_id)
GROUP BY ALL
