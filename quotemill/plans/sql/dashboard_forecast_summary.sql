SELECT series_id,
       q.quote_date AS last_actual_date,
       round_even(q.buy_price * 100, 0) / 100 AS last_actual,
       round_even(arg_min(forecast, forecast_date) * 100, 0) / 100 AS first_forecast,
       round_even(arg_max(forecast, forecast_date) * 100, 0) / 100 AS last_forecast,
       max(forecast_date) AS last_forecast_date
FROM {{current_forecasts}}
LEFT JOIN (SELECT * FROM {{numbered of recent_quotes}} WHERE later = 0) q USING (series_id)
GROUP BY series_id, q.quote_date, q.buy_price
