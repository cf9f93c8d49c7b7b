SELECT site_id, isodow(hour_start)::INT AS weekday, hour(hour_start)::INT AS hour, count(*) AS hours_observed,
       avg(energy) AS mean_energy, median(energy) AS median_energy, max(energy) AS max_energy
FROM (SELECT site_id, hour_start, sum(kw)::DOUBLE AS energy FROM timed_readings WHERE kw IS NOT NULL GROUP BY ALL)
GROUP BY ALL
