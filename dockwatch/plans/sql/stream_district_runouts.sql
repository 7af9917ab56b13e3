SELECT district, obs_date, count(*) AS n, count(DISTINCT station) AS stations
FROM registered
WHERE bikes = 0
GROUP BY ALL
