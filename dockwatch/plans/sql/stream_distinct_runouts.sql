SELECT DISTINCT station, ts AS observed_at FROM timed_feed_runouts
