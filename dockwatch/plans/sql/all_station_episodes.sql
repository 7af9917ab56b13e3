SELECT station, start_ts, end_ts, n, length_seconds,
       rank() OVER (PARTITION BY station ORDER BY length_seconds DESC) AS place
FROM episodes
WHERE source = 'history'
