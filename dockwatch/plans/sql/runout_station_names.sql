SELECT station FROM feed_runouts
