SELECT CAST(date_trunc('week', r.started_at) AS DATE) AS week_start, r.model,
       count(*) AS run_count,
       count(*) FILTER (r.status <> 'FINISHED') AS unfinished,
       count(*) FILTER (s.won) AS wins,
       count(*) FILTER (s.rmse <= 500) AS passed,
       wins / run_count AS win_share,
       median(s.rmse) AS median_rmse
FROM model_runs r
LEFT JOIN {{scored_runs}} s USING (run_id)
WHERE r.experiment = 'six_month_forecast'
GROUP BY week_start, r.model
