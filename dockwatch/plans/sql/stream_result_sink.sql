SELECT file_name, station, count(*) AS n FROM feed_runouts GROUP BY ALL
