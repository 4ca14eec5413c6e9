SELECT series_id, CAST(place AS INTEGER) AS place, r.run_id, model, rmse,
       CASE WHEN isfinite(mae) THEN mae END AS mae,
       rmse <= 600 AS passes_gate,
       r.run_id IS NOT DISTINCT FROM s.run_id AS is_serving
FROM {{scored_runs}} r
LEFT JOIN {{serving}} s USING (series_id)
WHERE place <= 3
