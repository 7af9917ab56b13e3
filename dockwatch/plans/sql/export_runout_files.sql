SELECT coalesce(strftime(ts, '%Y%m%d'), 'undated') AS folder, station, line FROM feed_runouts
