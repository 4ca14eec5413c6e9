WITH past AS (SELECT max(loaded_at) - INTERVAL 28 DAY AS known_at FROM quote_history),
known AS (SELECT * FROM quote_history WHERE loaded_at <= (SELECT known_at FROM past))
SELECT series_id, quote_date, k.buy_price, k.sell_price,
       k.buy_price <> q.buy_price OR k.sell_price <> q.sell_price AS revised_since
FROM {{quotes of known}} k
JOIN {{quotes of quote_history}} q USING (series_id, quote_date)
WHERE quote_date >= (SELECT CAST(known_at AS DATE) - INTERVAL 6 MONTH FROM past)
