WITH known AS (SELECT * FROM model_versions WHERE model_name = 'six_month_forecast'),
numbers AS (SELECT series_id, max(model_version) AS highest FROM known GROUP BY series_id)
SELECT series_id,
       coalesce(highest, 0)
           + row_number() OVER (PARTITION BY series_id ORDER BY started_at, run_id)
           AS model_version,
       batch_id, run_id, model, rmse, 'Production' AS stage
FROM {{scored_runs}}
ANTI JOIN known USING (series_id, run_id)
LEFT JOIN numbers USING (series_id)
WHERE won AND rmse <= 500
