SELECT series_id, quote_date, buy_price,
       count(*) OVER period AS period_quotes,
       avg(buy_price) OVER period AS period_mean,
       (buy_price - period_mean) / stddev_samp(buy_price) OVER period AS zscore_buy
FROM {{quotes of quote_history}}
WINDOW period AS (
    PARTITION BY series_id ORDER BY quote_date
    RANGE BETWEEN INTERVAL 6 MONTH PRECEDING AND CURRENT ROW
)
QUALIFY min(buy_price) OVER period < max(buy_price) OVER period AND abs(zscore_buy) > 3
