SELECT f.series_id, issued_at, forecast_date, horizon, forecast,
       q.buy_price AS actual,
       forecast - actual AS forecast_error,
       abs(forecast_error / nullif(actual, 0)) * 100 AS abs_pct_error
FROM {{forecasts}} f
LEFT JOIN {{quotes of quote_history}} q
    ON q.series_id = f.series_id AND q.quote_date = f.forecast_date
