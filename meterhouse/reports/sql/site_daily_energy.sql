SELECT site_id, date, sum(kw)::DOUBLE AS total_energy FROM timed_readings GROUP BY ALL
