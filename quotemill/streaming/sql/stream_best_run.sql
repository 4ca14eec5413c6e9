SELECT series_id, count(*) OVER (PARTITION BY series_id) AS scored_runs, run_id, model, rmse,
       rmse <= 600 AS passes_gate
FROM {{scored_runs}}
QUALIFY place = 1
