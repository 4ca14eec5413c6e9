SELECT quote_date,
       CAST(row_number() OVER (PARTITION BY quote_date ORDER BY abs(daily_return) DESC, series_id)
            AS INTEGER) AS place,
       series_id, buy_price, daily_return
FROM {{returns of quote_history}}
WHERE daily_return IS NOT NULL
QUALIFY place <= 10
