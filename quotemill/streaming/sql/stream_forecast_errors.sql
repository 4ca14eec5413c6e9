SELECT series_id, run_id, count(*) AS pair_count,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM {{pairs of recent_quotes}}
WHERE run_id IS NOT NULL
GROUP BY series_id, run_id
