SELECT series_id,
       quote_date + 1 AS gap_start,
       lead(quote_date) OVER by_date - 1 AS gap_end,
       CAST(gap_end - quote_date AS INTEGER) AS missing_days,
       buy_price AS price_before,
       lead(buy_price) OVER by_date AS price_after
FROM {{quotes of quote_history}}
WINDOW by_date AS (PARTITION BY series_id ORDER BY quote_date)
QUALIFY missing_days >= 4
