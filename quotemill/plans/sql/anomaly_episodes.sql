WITH scored AS (
    SELECT series_id, quote_date, abs((buy_price - mean) / deviation) AS distance
    FROM {{quotes of recent_quotes}}
    JOIN {{levels}} USING (series_id)
),
counted AS (
    SELECT *, count(*) FILTER (distance <= 3) OVER (PARTITION BY series_id ORDER BY quote_date)
                  AS calm_quotes
    FROM scored
)
SELECT series_id, min(quote_date) AS start_date, max(quote_date) AS end_date,
       count(*) AS quote_count, max(distance) AS max_abs_zscore
FROM counted
WHERE distance > 3
GROUP BY series_id, calm_quotes
