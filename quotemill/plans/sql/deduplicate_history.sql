SELECT *
FROM {{quotes of quote_history}}
JOIN (
    SELECT series_id, quote_date, count(*) AS load_count,
           count(DISTINCT (buy_price, sell_price)) AS price_count
    FROM quote_history
    WHERE isfinite(buy_price) AND isfinite(sell_price)
    GROUP BY series_id, quote_date
) USING (series_id, quote_date)
