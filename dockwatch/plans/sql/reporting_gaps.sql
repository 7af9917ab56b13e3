SELECT station, last_seen, next_seen,
       (epoch_us(next_seen) - epoch_us(last_seen)) // 1000000 AS gap_seconds,
       gap_seconds // 300 - 1 AS missed
FROM (
    SELECT station, ts AS last_seen, lead(ts) OVER (PARTITION BY station ORDER BY ts) AS next_seen
    FROM identified
)
WHERE gap_seconds >= 600
