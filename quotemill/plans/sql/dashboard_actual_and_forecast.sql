SELECT series_id, quote_date AS point_date, 'Факт' AS point_type, buy_price
FROM {{quotes of recent_quotes}}
SEMI JOIN {{forecasts}} USING (series_id)
UNION ALL
SELECT series_id, forecast_date, 'Прогноз', forecast FROM {{current_forecasts}}
