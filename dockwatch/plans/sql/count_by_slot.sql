SELECT station, slot, count(*) AS n FROM timed_feed_runouts GROUP BY ALL
