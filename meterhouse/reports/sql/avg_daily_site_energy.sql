SELECT site_id, avg(energy) AS avg_daily_energy
FROM (SELECT site_id, sum(kw) AS energy FROM timed_readings GROUP BY site_id, date)
GROUP BY ALL
