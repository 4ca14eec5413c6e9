SELECT * FROM {{monthly_mart of quote_history}}
WHERE month_start < (SELECT date_trunc('month', max(quote_date)) FROM quote_history)
