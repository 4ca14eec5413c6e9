WITH in_time AS (
    SELECT * FROM quote_history
    WHERE loaded_at < date_trunc('month', quote_date) + INTERVAL 1 MONTH
)
SELECT series_id, CAST(date_trunc('month', quote_date) AS DATE) AS month_start,
       count(built.buy_price) AS built_days,
       avg(built.buy_price) AS built_avg_buy_price,
       count(*) AS day_count,
       avg(latest.buy_price) AS avg_buy_price,
       count(*) FILTER (
           built.buy_price IS DISTINCT FROM latest.buy_price
           OR built.sell_price IS DISTINCT FROM latest.sell_price
       ) AS changed_days
FROM {{quotes of quote_history}} latest
LEFT JOIN {{quotes of in_time}} built USING (series_id, quote_date)
GROUP BY series_id, month_start
HAVING changed_days > 0
