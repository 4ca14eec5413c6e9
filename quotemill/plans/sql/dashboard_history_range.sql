SELECT series_id, quote_date, buy_price, sell_price, earlier + 1 AS point_no
FROM {{numbered of quote_history}}
