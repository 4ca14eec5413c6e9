WITH loads AS (
    SELECT *,
           lag(buy_price) OVER by_load AS old_buy_price,
           lag(sell_price) OVER by_load AS old_sell_price
    FROM (SELECT DISTINCT * FROM quote_history WHERE isfinite(buy_price) AND isfinite(sell_price))
    WINDOW by_load AS (PARTITION BY series_id, quote_date ORDER BY loaded_at, buy_price, sell_price)
)
SELECT series_id, quote_date,
       row_number() OVER (
           PARTITION BY series_id, quote_date ORDER BY loaded_at, buy_price, sell_price
       ) AS revision_no,
       loaded_at, old_buy_price, old_sell_price, buy_price, sell_price
FROM loads
WHERE buy_price <> old_buy_price OR sell_price <> old_sell_price
