SELECT hour_start AS hour, site_id, building_id, asset_id, count(*) AS reading_count,
       sum(kw)::DOUBLE AS total_energy_kwh, avg(kw) AS avg_power_kw
FROM timed_readings
GROUP BY ALL
