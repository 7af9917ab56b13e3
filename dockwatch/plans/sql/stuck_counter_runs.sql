SELECT station, min(ts) AS start_ts, max(ts) AS end_ts, bikes, count(*) AS n
FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY ts)
              - row_number() OVER (PARTITION BY station, bikes ORDER BY ts) AS run
    FROM levels
)
GROUP BY station, bikes, run
HAVING n >= 12 AND end_ts >= start_ts + INTERVAL 24 HOUR
