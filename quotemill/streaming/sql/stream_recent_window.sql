SELECT series_id, quote_date, buy_price, sell_price
FROM {{quotes of quote_history}}
QUALIFY quote_date >= max(quote_date) OVER () - INTERVAL 6 MONTH
