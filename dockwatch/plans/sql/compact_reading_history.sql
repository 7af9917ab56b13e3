SELECT station, observed_at, max(reading_id) AS reading_id,
       arg_max_null(status, reading_id) AS status,
       arg_max_null(bikes, reading_id) AS bikes,
       arg_max_null(docks, reading_id) AS docks,
       sum(copies)::BIGINT AS copies, count(*) > 1 AS conflict
FROM (
    SELECT station, observed_at, status, bikes, docks,
           max(reading_id) AS reading_id, count(*) AS copies
    FROM identified
    GROUP BY ALL
)
GROUP BY station, observed_at
