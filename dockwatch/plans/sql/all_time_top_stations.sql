SELECT (row_number() OVER (ORDER BY count(*) DESC, station))::INTEGER AS place,
       station, count(*) AS n
FROM (SELECT station, ts FROM runouts UNION SELECT station, ts FROM timed_feed_runouts)
GROUP BY station
QUALIFY place <= 10
