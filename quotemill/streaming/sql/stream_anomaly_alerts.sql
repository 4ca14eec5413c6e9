SELECT DISTINCT series_id, quote_date, buy_price, (buy_price - mean) / deviation AS zscore_buy
FROM {{lake_rows}}
JOIN {{levels}} USING (series_id)
WHERE abs(zscore_buy) > 3
