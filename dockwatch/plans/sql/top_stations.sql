SELECT (row_number() OVER (ORDER BY count(*) DESC, station))::INTEGER AS place,
       station, count(*) AS n
FROM feed_runouts
GROUP BY station
QUALIFY place <= 10
