WITH states AS (
    SELECT station, ts, arg_max(status, reading_id) = '0' AS in_service
    FROM identified
    WHERE status IS NOT NULL
    GROUP BY station, ts
)
SELECT down.station, min(down.ts) AS start_ts, max(down.ts) AS end_ts, up.ts AS back_ts,
       count(*) AS n
FROM (SELECT * FROM states WHERE NOT in_service) down
ASOF LEFT JOIN (SELECT * FROM states WHERE in_service) up
  ON down.station = up.station AND down.ts < up.ts
GROUP BY down.station, up.ts
