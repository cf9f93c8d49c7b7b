WITH days AS (
    SELECT site_id, date, sum(kw) AS energy, lag(sum(kw)) OVER (PARTITION BY site_id ORDER BY date) AS earlier
    FROM timed_readings GROUP BY site_id, date
)
SELECT site_id, date, energy::DOUBLE AS total, earlier::DOUBLE AS prev_total,
       100 * (energy - earlier)::DOUBLE / earlier::DOUBLE AS pct_increase
FROM days
WHERE earlier != 0 AND 5 * (energy - earlier) * sign(earlier) > abs(earlier)
