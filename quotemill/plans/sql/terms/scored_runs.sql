-- The experiment's runs with a finite RMSE, ranked within their series and within their batch.
SELECT *,
       row_number() OVER (PARTITION BY series_id ORDER BY rmse, started_at DESC, run_id) AS place,
       row_number() OVER (PARTITION BY series_id, batch_id ORDER BY rmse, model, run_id) = 1 AS won
FROM model_runs
WHERE experiment = 'six_month_forecast' AND isfinite(rmse)
