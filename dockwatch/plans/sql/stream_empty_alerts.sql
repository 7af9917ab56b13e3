SELECT station, start_ts AS since_ts, min(ts) AS alert_ts
FROM episodes JOIN episode_rows USING (source, station, episode)
WHERE source = 'history' AND ts >= start_ts + INTERVAL 30 MINUTE
GROUP BY ALL
