WITH linked AS (
    SELECT station, ts, bikes,
           CASE WHEN lag(bikes) OVER w = 0 AND ts <= lag(ts) OVER w + INTERVAL 600 SECOND
                THEN 0 ELSE 1 END AS opens,
           CASE WHEN lead(bikes) OVER w > 0 AND lead(ts) OVER w <= ts + INTERVAL 600 SECOND
                THEN lead(ts) OVER w END AS refill_ts
    FROM levels
    WINDOW w AS (PARTITION BY station ORDER BY ts)
),
outages AS (
    SELECT max(refill_ts) IS NOT NULL AS was_refilled,
           (epoch_us(coalesce(max(refill_ts), max(ts))) - epoch_us(min(ts))) // 60000000 AS lasted
    FROM (
        SELECT *, sum(opens) OVER (PARTITION BY station ORDER BY ts) AS outage
        FROM linked
        WHERE bikes = 0
    )
    GROUP BY station, outage
),
steps AS (
    SELECT lasted AS length_minutes,
           (SELECT count(*) FROM outages other WHERE other.lasted >= o.lasted) AS at_risk,
           count(*) AS refilled
    FROM outages o
    WHERE was_refilled
    GROUP BY lasted
)
SELECT *, product(1 - refilled / at_risk) OVER (ORDER BY length_minutes) AS still_empty FROM steps
