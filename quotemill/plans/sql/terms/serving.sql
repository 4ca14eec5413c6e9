-- Each series' highest version in Production under the served name.
SELECT series_id, model_version, run_id, count(*) OVER (PARTITION BY series_id) AS in_production
FROM model_versions
WHERE model_name = 'price_forecast' AND stage = 'Production'
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY model_version DESC) = 1
