WITH empties AS (
    SELECT e.station, e.ts, s.ts AS refilled_ts, s.bikes AS bikes_after
    FROM (SELECT * FROM levels WHERE bikes = 0) e
    ASOF LEFT JOIN (SELECT * FROM levels WHERE bikes > 0) s ON e.station = s.station AND e.ts < s.ts
)
SELECT station, min(ts) AS start_ts, refilled_ts, bikes_after,
       (epoch_us(refilled_ts) - epoch_us(min(ts))) // 1000000 AS wait_seconds, count(*) AS n
FROM empties
GROUP BY station, refilled_ts, bikes_after
