WITH quotes AS (
    SELECT *, CAST(later // 14 + 1 AS INTEGER) AS fold_no,
           avg(buy_price) OVER (
               PARTITION BY series_id ORDER BY quote_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
           ) AS forecast
    FROM {{numbered of quote_history}}
),
misses AS (
    SELECT series_id, fold_no, head.quote_date AS first_date, head.forecast,
           CASE WHEN abs(head.forecast - q.buy_price) < 1e-12 * abs(q.buy_price) THEN 0
                ELSE head.forecast - q.buy_price END AS miss
    FROM quotes head
    JOIN quotes q USING (series_id, fold_no)
    WHERE head.later = 14 * fold_no - 1 AND head.earlier >= 1
)
SELECT series_id, fold_no, first_date, forecast,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM misses
GROUP BY ALL
