SELECT *, CASE WHEN valid >= 100
               THEN rank() OVER (PARTITION BY valid >= 100 ORDER BY empty_rate DESC) END AS place
FROM (
    SELECT station, count(*) AS valid,
           count(*) FILTER (bikes = 0) AS empty_n, count(*) FILTER (docks = 0) AS full_n,
           empty_n / valid AS empty_rate, full_n / valid AS full_rate
    FROM valid_rows
    GROUP BY station
)
