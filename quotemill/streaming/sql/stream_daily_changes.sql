WITH lake AS {{lake_rows}}
SELECT series_id, quote_date, buy_price, sell_price, buy_change_pct, sell_change_pct
FROM {{returns of lake}}
