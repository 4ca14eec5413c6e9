-- The monthly statistics of the quotes. Values within relative 1e-12 count as equal.
WITH days AS (
    SELECT *, avg(buy_price) OVER (PARTITION BY series_id, month_start) AS mean
    FROM (
        SELECT *, CAST(date_trunc('month', quote_date) AS DATE) AS month_start
        FROM {{quotes of {{source}}}}
    )
),
months AS (
    SELECT series_id, month_start,
           avg(buy_price) AS mean,
           avg(sell_price) AS sell_mean,
           min(buy_price) AS lowest,
           max(buy_price) AS highest,
           CASE WHEN lowest < highest THEN stddev_pop(buy_price) ELSE 0 END AS volatility,
           quantile_cont(buy_price, [0.25, 0.5, 0.75]) AS quartiles,
           count(*) FILTER (
               buy_price - mean > 1e-12 * greatest(abs(buy_price), abs(mean))
           ) AS above_avg_days
    FROM days
    GROUP BY series_id, month_start
),
compared AS (
    SELECT m.*, p.mean AS previous,
           CASE WHEN abs(m.mean - p.mean) <= 1e-12 * greatest(abs(m.mean), abs(p.mean)) THEN 0
                ELSE m.mean - p.mean END AS change
    FROM months m
    LEFT JOIN months p
        ON p.series_id = m.series_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
)
SELECT series_id, month_start,
       mean AS avg_buy_price, sell_mean AS avg_sell_price,
       lowest AS min_buy_price, highest AS max_buy_price, volatility,
       quartiles[2] AS median_buy_price, quartiles[1] AS q1_buy_price, quartiles[3] AS q3_buy_price,
       quartiles[3] - quartiles[1] AS iqr_buy_price,
       change / nullif(previous, 0) AS month_return,
       CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' ELSE 'flat' END
           AS trend_direction,
       above_avg_days,
       highest - lowest AS max_drawdown
FROM compared
