SELECT window_start, station, count(*) FILTER (bikes = 0) AS n, count(*) AS valid
FROM (
    SELECT date_trunc('hour', ts) AS window_start, station, bikes FROM valid_rows
    UNION ALL
    SELECT date_trunc('hour', ts) - INTERVAL 1 HOUR, station, bikes FROM valid_rows
)
GROUP BY ALL
HAVING n > 0
