WITH fenced AS (
    SELECT series_id, quote_date, buy_price,
           q[1] - 1.5 * (q[2] - q[1]) AS lower_fence, q[2] + 1.5 * (q[2] - q[1]) AS upper_fence
    FROM (
        SELECT *, quantile_cont(buy_price, [0.25, 0.75])
                      OVER (PARTITION BY series_id, date_trunc('month', quote_date)) AS q
        FROM {{quotes of quote_history}}
    )
)
SELECT *, CASE WHEN buy_price < lower_fence THEN 'low' ELSE 'high' END AS side
FROM fenced
WHERE lower_fence - buy_price > 1e-12 * greatest(abs(lower_fence), abs(buy_price))
   OR buy_price - upper_fence > 1e-12 * greatest(abs(upper_fence), abs(buy_price))
