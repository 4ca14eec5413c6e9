SELECT * FROM (
    SELECT e.series_id,
           unnest([
               CASE WHEN s.run_id IS NULL THEN 'none_serving' END,
               CASE WHEN in_production > 1 THEN 'several_in_production' END,
               CASE WHEN s.run_id IS NULL THEN NULL
                    WHEN r.run_id IS NULL THEN 'unknown_run'
                    WHEN r.rmse IS NULL OR NOT isfinite(r.rmse) THEN 'unscored_run'
                    WHEN r.rmse > 600 THEN 'above_gate' END,
               CASE WHEN s.run_id IS NOT NULL AND a.run_id IS NULL THEN 'no_artifact' END
           ]) AS problem,
           s.model_version, s.run_id
    FROM (SELECT series_id FROM price_series UNION SELECT series_id FROM model_versions) e
    LEFT JOIN {{serving}} s ON s.series_id = e.series_id
    LEFT JOIN model_runs r ON r.run_id = s.run_id
    LEFT JOIN model_artifacts a ON a.run_id = s.run_id
)
WHERE problem IS NOT NULL
