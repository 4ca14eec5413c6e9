WITH pooled AS (SELECT * FROM recent_quotes UNION ALL BY NAME SELECT * FROM {{lake_rows}})
SELECT * FROM {{quotes of pooled}}
WHERE quote_date >= (SELECT max(load_date) - INTERVAL 6 MONTH FROM lake_quotes)
