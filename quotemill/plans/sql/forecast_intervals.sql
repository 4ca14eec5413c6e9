WITH bands AS (
    SELECT horizon, count(*) AS pairs, quantile_cont(actual / forecast, [0.05, 0.95]) AS band
    FROM {{pairs of quote_history}}
    WHERE forecast > 0
    GROUP BY horizon
)
SELECT series_id, forecast_date, horizon, forecast, coalesce(pairs, 0) AS pair_count,
       forecast * band[1] AS lower_bound, forecast * band[2] AS upper_bound
FROM {{current_forecasts}}
LEFT JOIN bands USING (horizon)
