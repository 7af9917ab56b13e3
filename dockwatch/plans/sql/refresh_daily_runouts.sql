SELECT obs_date, station, count(*) AS n,
       count(*) FILTER (received_at >= TIMESTAMP '2017-04-10 12:00:00') AS added,
       rank() OVER (PARTITION BY obs_date ORDER BY count(*) DESC) AS place
FROM runouts
GROUP BY obs_date, station
