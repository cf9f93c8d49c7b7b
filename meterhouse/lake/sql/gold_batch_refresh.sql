WITH dated AS (SELECT *, strftime(event_time, '%Y-%m-%d') AS date, hour(event_time)::INT AS hour FROM silver_readings)
SELECT 'hourly_energy' AS gold_table, date, hour, site_id, building_id, asset_id,
       sum(kw)::DOUBLE AS total_energy_kwh, avg(kw) AS avg_power_kw
FROM dated GROUP BY ALL
UNION ALL BY NAME
SELECT 'daily_utilization' AS gold_table, date, site_id, building_id, asset_id, count(*) AS reading_count
FROM dated GROUP BY ALL
UNION ALL BY NAME
SELECT 'avg_environment' AS gold_table, date, hour, site_id, avg(ROUNDED(temperature)) AS avg_temp_c,
       avg(ROUNDED(humidity)) AS avg_humidity_pct, avg(ROUNDED(pressure)) AS avg_pressure_hpa
FROM dated GROUP BY ALL
