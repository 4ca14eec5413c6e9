WITH differenced AS (
    SELECT series_id, earlier,
           (buy_price - lag(buy_price, 1) OVER by_date)
               - (lag(buy_price, 7) OVER by_date - lag(buy_price, 8) OVER by_date) AS w,
           max(abs(buy_price)) OVER (PARTITION BY series_id) AS largest
    FROM {{numbered of quote_history}}
    WHERE earlier + 1 + later >= 45
    WINDOW by_date AS (PARTITION BY series_id ORDER BY quote_date)
),
centred AS (
    SELECT series_id, earlier, w - avg(w) OVER whole AS c,
           CASE WHEN max(w) OVER whole - min(w) OVER whole > 1e-12 * largest
                THEN var_pop(w) OVER whole * count(*) OVER whole END AS squares
    FROM differenced
    WHERE w IS NOT NULL
    WINDOW whole AS (PARTITION BY series_id)
),
ratios AS (
    SELECT a.series_id, CAST(lag_no AS INTEGER) AS lag_no, count(*) AS pair_count,
           sum(a.c * b.c) / max(a.squares) AS ratio
    FROM (SELECT *, unnest(generate_series(1, 14)) AS lag_no FROM centred) a
    JOIN centred b ON b.series_id = a.series_id AND b.earlier = a.earlier - lag_no
    GROUP BY ALL
)
SELECT series_id, lag_no, pair_count,
       CASE WHEN abs(ratio) < 1e-9 THEN 0 ELSE ratio END AS autocorrelation
FROM ratios
