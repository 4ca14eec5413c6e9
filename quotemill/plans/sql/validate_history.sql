SELECT series_id,
       CASE WHEN buy_price IS NULL OR sell_price IS NULL THEN 'missing'
            WHEN NOT (isfinite(buy_price) AND isfinite(sell_price)) THEN 'not_finite'
            WHEN least(buy_price, sell_price) <= 0 THEN 'not_positive'
            WHEN sell_price < buy_price THEN 'crossed'
            ELSE 'ok' END AS verdict,
       count(*) AS row_count, min(quote_date) AS first_date, max(quote_date) AS last_date
FROM quote_history
GROUP BY series_id, verdict
