SELECT series_id, CAST(date_trunc('month', load_date) AS DATE) AS month_start,
       CAST(sum(copies) AS BIGINT) AS rows_before,
       count(*) AS rows_after,
       count(DISTINCT load_date) AS load_days
FROM (SELECT *, count(*) AS copies FROM lake_quotes GROUP BY ALL)
GROUP BY series_id, month_start
