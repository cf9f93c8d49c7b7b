SELECT site_id, building_id, date,
       coalesce(sum(kw) FILTER (operating_mode = 'Normal'), 0)::DOUBLE AS normal_energy,
       coalesce(sum(kw) FILTER (operating_mode = 'Idle'), 0)::DOUBLE AS idle_energy,
       coalesce(sum(kw) FILTER (operating_mode = 'Maintenance'), 0)::DOUBLE AS maintenance_energy,
       coalesce(sum(kw) FILTER (operating_mode = 'Fault'), 0)::DOUBLE AS fault_energy,
       coalesce(sum(kw) FILTER ((operating_mode IN ('Normal', 'Idle', 'Maintenance', 'Fault')) IS NOT TRUE), 0)::DOUBLE
           AS other_energy
FROM timed_readings
GROUP BY ALL
