SELECT station, grid_ts, arg_max(bikes, ts) AS bikes, max(ts) AS observed_at
FROM (
    SELECT *, unnest(range(
        time_bucket(INTERVAL 5 MINUTE, ts), ts + INTERVAL 30 MINUTE, INTERVAL 5 MINUTE)) AS grid_ts
    FROM levels
)
WHERE grid_ts >= ts
GROUP BY ALL
