SELECT series_id, avg(buy_price) AS forecast, CAST(count(*) AS INTEGER) AS values_used,
       max(quote_date) + 1 AS first_forecast_date, max(quote_date) + 14 AS last_forecast_date
FROM {{numbered of recent_quotes}}
WHERE later < 7
GROUP BY series_id
