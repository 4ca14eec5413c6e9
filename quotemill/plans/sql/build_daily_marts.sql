SELECT series_id, quote_date, buy_price, sell_price, buy_change_pct, sell_change_pct,
       round(daily_return, 6) AS daily_return,
       round((buy_price - mean) / deviation, 6) AS zscore_buy,
       CASE WHEN abs((buy_price - mean) / deviation) > 3 THEN 1 ELSE 0 END AS anomaly_flag
FROM {{returns of recent_quotes}}
LEFT JOIN {{levels}} USING (series_id)
