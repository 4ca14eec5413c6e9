SELECT coalesce(r.model, 'unknown') AS model, horizon, count(*) AS pair_count,
       avg(abs(miss / actual) * 100) AS mape,
       avg(abs((known.buy_price - actual) / actual) * 100) AS naive_mape,
       count(*) FILTER (forecast > actual) AS over_count
FROM {{pairs of quote_history}} p
ASOF JOIN {{quotes of quote_history}} known
    ON known.series_id = p.series_id AND p.origin_date >= known.quote_date
LEFT JOIN model_runs r ON r.run_id = p.run_id
WHERE actual <> 0
GROUP BY ALL
