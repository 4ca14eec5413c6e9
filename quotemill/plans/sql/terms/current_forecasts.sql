-- The forecasts of each series' latest issue.
SELECT * FROM {{forecasts}} QUALIFY issued_at = max(issued_at) OVER (PARTITION BY series_id)
