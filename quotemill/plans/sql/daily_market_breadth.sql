SELECT coalesce(nullif(upper(trim(s.currency, ' ')), ''), 'UNKNOWN') AS currency, quote_date,
       count(*) AS quoted,
       count(*) FILTER (daily_return > 0) AS rising,
       count(*) FILTER (daily_return < 0) AS falling,
       count(*) FILTER (daily_return = 0) AS unchanged,
       median(daily_return) AS median_return
FROM {{returns of quote_history}}
LEFT JOIN price_series s USING (series_id)
GROUP BY ALL
