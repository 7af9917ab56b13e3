SELECT station, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*)::INTEGER AS day_count, sum(n)::BIGINT AS n
FROM (
    SELECT *, obs_date - (row_number() OVER w)::INTEGER AS streak
    FROM station_days
    WHERE n > 0
    WINDOW w AS (PARTITION BY station ORDER BY obs_date)
)
GROUP BY station, streak
HAVING day_count >= 3
