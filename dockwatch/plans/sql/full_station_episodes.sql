WITH marked AS (
    SELECT station, ts,
           CASE WHEN ts <= lag(ts) OVER (PARTITION BY station ORDER BY ts) + INTERVAL 300 SECOND
                THEN 0 ELSE 1 END AS opens
    FROM valid_rows
    WHERE docks = 0
)
SELECT station, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n,
       (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 + 300 AS length_seconds,
       rank() OVER (PARTITION BY station ORDER BY length_seconds DESC) AS place
FROM (SELECT *, sum(opens) OVER (PARTITION BY station ORDER BY ts) AS episode FROM marked)
GROUP BY station, episode
