-- Quotes with their previous prices and the relative changes from those.
SELECT *,
       (buy_price - previous_buy) / nullif(previous_buy, 0) AS daily_return,
       round(daily_return * 100, 2) AS buy_change_pct,
       round((sell_price - previous_sell) / nullif(previous_sell, 0) * 100, 2) AS sell_change_pct
FROM (
    SELECT *,
           lag(buy_price) OVER by_date AS previous_buy,
           lag(sell_price) OVER by_date AS previous_sell
    FROM {{quotes of {{source}}}}
    WINDOW by_date AS (PARTITION BY series_id ORDER BY quote_date)
)
