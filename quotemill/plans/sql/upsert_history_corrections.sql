WITH lake AS {{lake_rows}},
paired AS (
    SELECT series_id, quote_date, h, l,
           CASE WHEN h.loaded_at IS NULL THEN 'inserted'
                WHEN l.loaded_at > h.loaded_at
                     AND (l.buy_price <> h.buy_price OR l.sell_price <> h.sell_price) THEN 'updated'
                ELSE 'kept' END AS merge_action
    FROM {{quotes of quote_history}} h
    FULL JOIN {{quotes of lake}} l USING (series_id, quote_date)
)
SELECT series_id, quote_date, chosen.buy_price, chosen.sell_price, chosen.loaded_at, merge_action
FROM (SELECT *, CASE WHEN merge_action = 'kept' THEN h ELSE l END AS chosen FROM paired)
