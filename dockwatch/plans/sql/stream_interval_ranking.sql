SELECT *, rank() OVER (PARTITION BY interval_start ORDER BY n DESC) AS place
FROM (
    SELECT time_bucket(INTERVAL 10 SECOND, arrived_at) AS interval_start, station, count(*) AS n
    FROM feed_files JOIN feed_runouts USING (file_name)
    GROUP BY ALL
)
