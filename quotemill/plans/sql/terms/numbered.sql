-- Quotes with the number of earlier and of later quotes in their series.
SELECT *,
       row_number() OVER (PARTITION BY series_id ORDER BY quote_date) - 1 AS earlier,
       row_number() OVER (PARTITION BY series_id ORDER BY quote_date DESC) - 1 AS later
FROM {{quotes of {{source}}}}
