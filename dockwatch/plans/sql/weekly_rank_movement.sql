WITH weeks AS (
    SELECT week_start, station, count(*) AS n,
           rank() OVER (PARTITION BY week_start ORDER BY count(*) DESC) AS place
    FROM (SELECT date_trunc('week', ts)::DATE AS week_start, station FROM runouts)
    GROUP BY week_start, station
)
SELECT w.*, coalesce(p.n, 0) AS previous_n, p.place AS previous_place, p.place - w.place AS climb
FROM weeks w LEFT JOIN weeks p ON p.station = w.station AND p.week_start = w.week_start - 7
