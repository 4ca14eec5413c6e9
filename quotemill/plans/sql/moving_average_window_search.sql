WITH quotes AS (
    SELECT *, later // 14 + 1 AS fold_no,
           list(buy_price) OVER (
               PARTITION BY series_id ORDER BY quote_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
           ) AS past
    FROM {{numbered of quote_history}}
),
folds AS (
    SELECT series_id, fold_no, window_size, list_avg(past[-window_size:]) AS forecast
    FROM (
        SELECT *, unnest([1, 3, 7, 14, 28]) AS window_size
        FROM quotes WHERE later = 14 * fold_no - 1 AND earlier >= 28
    )
),
scores AS (
    SELECT series_id, window_size, count(DISTINCT fold_no) AS fold_count,
           sqrt(avg(CASE WHEN abs(forecast - buy_price) < 1e-12 * abs(buy_price) THEN 0
                         ELSE (forecast - buy_price) ** 2 END)) AS rmse
    FROM folds
    JOIN quotes USING (series_id, fold_no)
    GROUP BY series_id, window_size
)
SELECT series_id, window_size, fold_count, rmse,
       window_size = min(window_size) FILTER (rmse - lowest <= 1e-9 * rmse)
           OVER (PARTITION BY series_id) AS is_best
FROM (SELECT *, min(rmse) OVER (PARTITION BY series_id) AS lowest FROM scores)
