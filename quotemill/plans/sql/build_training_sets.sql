WITH numbered AS {{numbered of recent_quotes}},
scales AS (
    SELECT series_id, avg(abs(buy_price)) AS price_scale
    FROM numbered WHERE later >= 14 GROUP BY series_id HAVING price_scale > 0
)
SELECT series_id, quote_date,
       CASE WHEN later < 14 THEN 'test' ELSE 'train' END AS split_name,
       price_scale,
       buy_price / price_scale AS label,
       lag(buy_price, 1) OVER by_date / price_scale AS lag1,
       lag(buy_price, 7) OVER by_date / price_scale AS lag7,
       avg(buy_price) OVER (by_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) / price_scale
           AS prior_mean7
FROM numbered
JOIN scales USING (series_id)
WINDOW by_date AS (PARTITION BY series_id ORDER BY quote_date)
QUALIFY lag7 IS NOT NULL
