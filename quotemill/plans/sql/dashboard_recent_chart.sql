SELECT series_id, quote_date, buy_price, sell_price, buy_change_pct, sell_change_pct,
       row_number() OVER (PARTITION BY series_id ORDER BY quote_date) AS point_no
FROM {{returns of recent_quotes}}
