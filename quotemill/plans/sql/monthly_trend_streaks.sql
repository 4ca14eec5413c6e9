WITH marked AS (
    SELECT *, lag(trend_direction) OVER by_month IS DISTINCT FROM trend_direction
                  OR lag(month_start) OVER by_month + INTERVAL 1 MONTH <> month_start AS begins
    FROM {{monthly_mart of quote_history}}
    WINDOW by_month AS (PARTITION BY series_id ORDER BY month_start)
),
counted AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY series_id ORDER BY month_start) AS streak
    FROM marked
)
SELECT series_id, min(month_start) AS start_month, max(month_start) AS end_month, trend_direction,
       count(*) AS month_count,
       arg_min(avg_buy_price, month_start) AS first_avg_price,
       arg_max(avg_buy_price, month_start) AS last_avg_price
FROM counted
GROUP BY series_id, streak, trend_direction
