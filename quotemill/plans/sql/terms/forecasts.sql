-- The logged forecasts that are finite, each once.
SELECT DISTINCT *, CAST(forecast_date - origin_date AS INTEGER) AS horizon
FROM forecast_log
WHERE isfinite(forecast)
