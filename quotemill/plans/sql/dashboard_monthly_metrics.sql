WITH months AS (
    SELECT series_id, CAST(date_trunc('month', quote_date) AS DATE) AS month_start,
           1e-12 * max(greatest(abs(buy_price), abs(sell_price))) AS noise,
           avg(buy_price) AS avg_buy_price,
           avg(sell_price) AS avg_sell_price,
           avg(sell_price - buy_price) AS avg_spread,
           stddev_pop(buy_price) AS volatility,
           max(buy_price) AS max_buy_price,
           min(buy_price) AS min_buy_price
    FROM {{quotes of quote_history}}
    GROUP BY series_id, month_start
)
SELECT series_id, month_start, metric,
       CASE WHEN metric IN ('avg_spread', 'volatility') AND abs(amount) < noise THEN 0
            ELSE amount END AS metric_value
FROM months UNPIVOT (
    amount FOR metric IN (
        avg_buy_price, avg_sell_price, avg_spread, volatility, max_buy_price, min_buy_price
    )
)
