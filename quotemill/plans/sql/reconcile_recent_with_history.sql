SELECT * FROM (
    SELECT series_id, quote_date,
           CASE WHEN quote_date < (SELECT max(quote_date) - INTERVAL 6 MONTH FROM recent_quotes)
                     THEN CASE WHEN r.buy_price IS NOT NULL THEN 'expired' END
                WHEN h.buy_price IS NULL THEN 'only_recent'
                WHEN r.buy_price IS NULL THEN 'only_history'
                WHEN r.buy_price <> h.buy_price OR r.sell_price <> h.sell_price THEN 'differs'
           END AS problem,
           r.buy_price AS recent_buy_price, r.sell_price AS recent_sell_price,
           h.buy_price AS history_buy_price, h.sell_price AS history_sell_price
    FROM {{quotes of recent_quotes}} r
    FULL JOIN {{quotes of quote_history}} h USING (series_id, quote_date)
)
WHERE problem IS NOT NULL
