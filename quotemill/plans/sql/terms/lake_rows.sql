-- The lake's rows that have a date and two finite prices, in the shape of the history.
SELECT series_id, CAST(quote_ts AS DATE) AS quote_date, buy_price, sell_price,
       written_at AS loaded_at
FROM lake_quotes
WHERE quote_ts IS NOT NULL AND isfinite(buy_price) AND isfinite(sell_price)
