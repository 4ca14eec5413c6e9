WITH pooled AS (SELECT * FROM quote_history UNION ALL BY NAME SELECT * FROM {{lake_rows}})
SELECT series_id, quote_date, n.buy_price, n.sell_price, n.buy_change_pct, n.sell_change_pct,
       CASE WHEN o.buy_price IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
FROM {{returns of pooled}} n
LEFT JOIN {{returns of quote_history}} o USING (series_id, quote_date)
WHERE n.buy_price IS DISTINCT FROM o.buy_price
   OR n.sell_price IS DISTINCT FROM o.sell_price
   OR n.previous_buy IS DISTINCT FROM o.previous_buy
   OR n.previous_sell IS DISTINCT FROM o.previous_sell
