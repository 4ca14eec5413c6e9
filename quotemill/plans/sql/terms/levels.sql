-- The mean and sample deviation of each series with two different recent buy prices.
SELECT series_id, avg(buy_price) AS mean, stddev_samp(buy_price) AS deviation
FROM {{quotes of recent_quotes}}
GROUP BY series_id
HAVING min(buy_price) < max(buy_price)
