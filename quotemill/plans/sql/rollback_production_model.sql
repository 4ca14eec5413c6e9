SELECT s.series_id,
       s.model_version AS from_version,
       max(v.model_version) AS to_version,
       coalesce(arg_max(v.run_id, v.model_version), s.run_id) AS run_id,
       CASE WHEN to_version IS NULL THEN 0 ELSE s.in_production END AS archived_count
FROM {{serving}} s
LEFT JOIN model_versions v
    ON v.series_id = s.series_id AND v.model_name = 'price_forecast' AND v.stage = 'Archived'
    AND v.model_version < s.model_version AND v.run_id <> s.run_id
GROUP BY s.series_id, s.model_version, s.run_id, s.in_production
