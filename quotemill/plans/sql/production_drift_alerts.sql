WITH live AS (
    SELECT series_id, run_id, count(*) AS pairs, sqrt(avg(miss * miss)) AS live_rmse
    FROM {{pairs of quote_history}}
    GROUP BY series_id, run_id
)
SELECT s.series_id, s.run_id,
       CASE WHEN isfinite(r.rmse) THEN r.rmse END AS holdout_rmse,
       coalesce(pairs, 0) AS pair_count,
       live_rmse,
       CASE WHEN pairs IS NULL THEN 'no_data'
            WHEN live_rmse > 600 THEN 'fails_gate'
            WHEN live_rmse > holdout_rmse THEN 'degraded'
            ELSE 'ok' END AS verdict
FROM {{serving}} s
LEFT JOIN model_runs r ON r.run_id = s.run_id
LEFT JOIN live l ON l.series_id = s.series_id AND l.run_id = s.run_id
