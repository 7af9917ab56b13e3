SELECT count(DISTINCT station) AS stations FROM feed_runouts
