WITH eligible AS (SELECT * FROM {{scored_runs}} WHERE won AND rmse <= 600)
SELECT series_id, row_number() OVER in_order AS promotion_no, run_id, model, rmse,
       started_at AS serving_from, lead(started_at) OVER in_order AS serving_until
FROM eligible e
WHERE NOT EXISTS (
    SELECT 1 FROM eligible rival
    WHERE rival.series_id = e.series_id AND rival.rmse <= e.rmse
      AND (rival.started_at, rival.run_id) < (e.started_at, e.run_id)
)
WINDOW in_order AS (PARTITION BY series_id ORDER BY started_at, run_id)
