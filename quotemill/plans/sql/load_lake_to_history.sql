WITH lake AS {{lake_rows}}
SELECT * FROM {{quotes of lake}} ANTI JOIN quote_history USING (series_id, quote_date)
