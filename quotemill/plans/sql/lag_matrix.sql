SELECT series_id, quote_date, span[13] AS y,
       span[12] AS lag_1, span[11] AS lag_2, span[10] AS lag_3, span[9] AS lag_4,
       span[8] AS lag_5, span[7] AS lag_6, span[6] AS lag_7, span[5] AS lag_8,
       span[4] AS lag_9, span[3] AS lag_10, span[2] AS lag_11, span[1] AS lag_12
FROM (
    SELECT series_id, quote_date,
           list(buy_price) OVER (PARTITION BY series_id ORDER BY quote_date ROWS 12 PRECEDING)
               AS span
    FROM {{quotes of quote_history}}
)
WHERE len(span) = 13
