SELECT series_id, count(*) AS pair_count,
       avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse,
       avg(abs(miss / nullif(actual, 0)) * 100) AS mape,
       CASE WHEN min(actual) < max(actual) THEN 1 - avg(miss * miss) / var_pop(actual) END AS r2
FROM {{pairs of quote_history}}
GROUP BY series_id
