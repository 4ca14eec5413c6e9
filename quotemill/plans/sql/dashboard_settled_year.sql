SELECT series_id, quote_date, buy_price, sell_price,
       row_number() OVER (PARTITION BY series_id ORDER BY quote_date) AS point_no
FROM {{quotes of quote_history}}
WHERE (SELECT max(quote_date) FROM quote_history) - quote_date BETWEEN 90 AND 90 + 365
