WITH quotes AS {{quotes of quote_history}},
calendar AS (
    SELECT series_id,
           CAST(unnest(generate_series(min(quote_date), max(quote_date), INTERVAL 1 DAY)) AS DATE)
               AS calendar_date
    FROM quotes GROUP BY series_id
)
SELECT c.series_id, calendar_date, quote_date AS source_date, buy_price, sell_price,
       CAST(calendar_date - quote_date AS INTEGER) AS age_days
FROM calendar c
ASOF JOIN quotes q ON q.series_id = c.series_id AND c.calendar_date >= q.quote_date
