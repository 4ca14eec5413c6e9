WITH scored AS {{scored_runs}},
numbers AS (
    SELECT series_id, max(model_version) AS highest
    FROM model_versions WHERE model_name = 'price_forecast' GROUP BY series_id
)
SELECT c.series_id, c.run_id, c.rmse,
       s.model_version AS incumbent_version,
       i.rmse AS incumbent_rmse,
       CASE WHEN c.rmse > 600 THEN 'rejected'
            WHEN i.rmse <= c.rmse THEN 'archived'
            ELSE 'promoted' END AS outcome,
       CASE WHEN outcome <> 'rejected' THEN coalesce(highest, 0) + 1 END AS new_version,
       CASE WHEN outcome = 'promoted' THEN new_version ELSE s.model_version END AS serving_version
FROM scored c
LEFT JOIN {{serving}} s ON s.series_id = c.series_id
LEFT JOIN scored i ON i.run_id = s.run_id
LEFT JOIN numbers n ON n.series_id = c.series_id
WHERE c.place = 1
