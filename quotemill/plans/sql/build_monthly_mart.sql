SELECT * FROM {{monthly_mart of quote_history}}
