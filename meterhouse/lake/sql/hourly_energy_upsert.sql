SELECT date_trunc('hour', event_time) AS hour, site_id, building_id, asset_id, count(*) AS reading_count,
       sum(kw)::DOUBLE AS total_energy_kwh, avg(kw) AS avg_power_kw,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS outcome
FROM (SELECT *, false AS is_new FROM silver_readings UNION ALL BY NAME SELECT *, true AS is_new FROM silver_messages)
WHERE event_time IS NOT NULL
GROUP BY ALL
