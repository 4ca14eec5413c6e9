SELECT series_id, step, last_date + step AS forecast_date, forecast, values_used
FROM (
    SELECT series_id, CAST(unnest(generate_series(1, 14)) AS INTEGER) AS step,
           max(quote_date) AS last_date, avg(buy_price) AS forecast,
           CAST(count(*) AS INTEGER) AS values_used
    FROM {{numbered of recent_quotes}}
    WHERE later < 7
    GROUP BY series_id
)
