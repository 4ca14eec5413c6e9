WITH pooled AS (SELECT * FROM quote_history UNION ALL BY NAME SELECT * FROM {{lake_rows}})
SELECT * FROM {{quotes of pooled}}
