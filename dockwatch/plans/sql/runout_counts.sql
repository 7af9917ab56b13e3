SELECT station, count(*) AS n FROM feed_runouts GROUP BY station
