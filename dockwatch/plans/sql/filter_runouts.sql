SELECT * EXCLUDE (line, ts, stock) FROM feed_runouts
