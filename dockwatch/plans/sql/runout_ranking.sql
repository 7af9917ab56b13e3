SELECT station, count(*) AS n, rank() OVER (ORDER BY count(*) DESC) AS place,
       count(*) OVER () AS stations
FROM feed_runouts
WHERE ends_with(file_name, '.csv')
GROUP BY station
