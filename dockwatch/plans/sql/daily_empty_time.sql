WITH held AS (
    SELECT station, bikes, ts, (ts::DATE + 1)::TIMESTAMP AS midnight,
           least(lead(ts) OVER (PARTITION BY station ORDER BY ts), ts + INTERVAL 300 SECOND) AS stop
    FROM levels
),
pieces AS (
    SELECT station, bikes, ts::DATE AS obs_date,
           epoch_us(least(stop, midnight)) - epoch_us(ts) AS micros
    FROM held
    UNION ALL
    SELECT station, bikes, midnight::DATE, epoch_us(stop) - epoch_us(midnight)
    FROM held
    WHERE stop > midnight
)
SELECT station, obs_date, sum(micros) / 1e6 AS covered_seconds,
       coalesce(sum(micros) FILTER (bikes = 0), 0) / 1e6 AS empty_seconds,
       sum(micros::HUGEINT * bikes) / sum(micros) AS mean_bikes
FROM pieces
GROUP BY ALL
