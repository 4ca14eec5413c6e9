WITH falls AS (
    SELECT *, (peak - buy_price) / peak AS drawdown
    FROM (
        SELECT *, max(buy_price) OVER (PARTITION BY series_id ORDER BY quote_date) AS peak
        FROM {{quotes of quote_history}}
        WHERE buy_price > 0
    )
),
troughs AS (
    SELECT * FROM falls
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY drawdown DESC, quote_date) = 1
)
SELECT t.series_id, t.drawdown AS max_drawdown,
       min(f.quote_date) FILTER (f.buy_price = t.peak) AS peak_date,
       CASE WHEN t.drawdown > 0 THEN t.quote_date END AS trough_date,
       min(f.quote_date) FILTER (f.quote_date > t.quote_date) AS recovery_date
FROM troughs t
LEFT JOIN falls f ON f.series_id = t.series_id AND f.buy_price >= t.peak AND t.drawdown > 0
GROUP BY t.series_id, t.drawdown, t.quote_date
