-- Each forecast with the buy price quoted on its day.
SELECT f.*, q.buy_price AS actual, f.forecast - q.buy_price AS miss
FROM {{forecasts}} f
JOIN {{quotes of {{source}}}} q ON q.series_id = f.series_id AND q.quote_date = f.forecast_date
