SELECT series_id, load_date, CAST(quote_ts AS DATE) AS quote_date,
       CASE WHEN isfinite(buy_price) THEN buy_price END AS buy_price,
       CASE WHEN isfinite(sell_price) THEN sell_price END AS sell_price
FROM lake_quotes
WHERE load_date = (SELECT max(load_date) FROM lake_quotes)
