-- Per series and date, the latest row with two finite prices.
SELECT series_id, quote_date, buy_price, sell_price, loaded_at
FROM {{source}}
WHERE isfinite(buy_price) AND isfinite(sell_price)
QUALIFY row_number() OVER (
    PARTITION BY series_id, quote_date ORDER BY loaded_at DESC, buy_price DESC, sell_price DESC
) = 1
