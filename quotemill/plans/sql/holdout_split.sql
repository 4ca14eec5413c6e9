SELECT *, row_number() OVER (PARTITION BY series_id, split_name ORDER BY quote_date) AS step
FROM (
    SELECT series_id, quote_date, buy_price,
           CASE WHEN later < 14 THEN 'test' ELSE 'train' END AS split_name
    FROM {{numbered of recent_quotes}}
)
