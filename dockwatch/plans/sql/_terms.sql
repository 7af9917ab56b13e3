WITH split_lines AS (
    SELECT line_id, file_name, line, string_split(line, ';') AS f FROM feed_lines
),
-- Lines with seven fields. ts is null where the time is bad, stock where the count of bikes is.
parsed AS (
    SELECT line_id, file_name, line,
           f[1] AS status, f[2] AS station, f[3] AS longitude, f[4] AS latitude,
           f[5] AS observed_at, f[6] AS bikes, f[7] AS docks,
           CASE WHEN regexp_full_match(
                        f[5], '\d\d?-\d\d?-\d{4} +([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
                     AND f[5] NOT LIKE '%-0000 %'
                THEN try_strptime(regexp_replace(f[5], ' +', ' '), '%d-%m-%Y %H:%M:%S')
           END AS ts,
           CASE WHEN regexp_full_match(f[6], '\d{1,9}') THEN TRY_CAST(f[6] AS INTEGER) END AS stock
    FROM split_lines
    WHERE len(f) = 7
),
feed_runouts AS (
    SELECT * FROM parsed WHERE status = '0' AND bikes = '0'
),
timed_feed_runouts AS (
    SELECT *, dayname(ts) || '_' || hour(ts) AS slot FROM feed_runouts WHERE ts IS NOT NULL
),
-- One batch per listed file, in name order.
batches AS (
    SELECT file_name, row_number() OVER (ORDER BY file_name) - 1 AS batch_id FROM feed_files
),
identified AS (
    SELECT *, observed_at AS ts, observed_at::DATE AS obs_date,
           dayname(observed_at) || '_' || hour(observed_at) AS slot
    FROM readings
    WHERE station IS NOT NULL AND observed_at IS NOT NULL
),
valid_rows AS (
    SELECT * FROM identified WHERE status = '0' AND bikes >= 0
),
runouts AS (
    SELECT * FROM valid_rows WHERE bikes = 0
),
station_days AS (
    SELECT station, obs_date, count(*) AS valid, count(*) FILTER (bikes = 0) AS n
    FROM valid_rows
    GROUP BY ALL
),
-- One reading per station and time: the last correction.
levels AS (
    SELECT station, ts, arg_max(bikes, reading_id) AS bikes,
           arg_max_null(docks, reading_id) AS docks
    FROM valid_rows
    GROUP BY ALL
),
interval_levels AS (
    SELECT station, time_bucket(INTERVAL 5 MINUTE, ts) AS interval_start,
           arg_max(bikes, ts) AS bikes
    FROM levels
    GROUP BY ALL
),
-- The run-outs of either source, numbered by their station's episode.
episode_rows AS (
    SELECT source, station, ts,
           sum(opens) OVER (PARTITION BY source, station ORDER BY ts) AS episode
    FROM (
        SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY source, station ORDER BY ts)
                                  + INTERVAL 300 SECOND THEN 0 ELSE 1 END AS opens
        FROM (
            SELECT 'history' AS source, station, ts FROM runouts
            UNION ALL
            SELECT 'feed', station, ts FROM timed_feed_runouts
        )
    )
),
episodes AS (
    SELECT source, station, episode, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n,
           (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 + 300 AS length_seconds
    FROM episode_rows
    GROUP BY source, station, episode
),
kept_entries AS (
    SELECT * FROM station_register
    QUALIFY row_number() OVER (PARTITION BY station, valid_from ORDER BY entry_id DESC) = 1
),
-- Valid readings with the register entry of their time.
registered AS (
    SELECT r.*, coalesce(e.district, 'unknown') AS district, e.capacity
    FROM valid_rows r
    ASOF LEFT JOIN kept_entries e ON r.station = e.station AND r.ts >= e.valid_from
),
positions AS (
    SELECT station, longitude, latitude
    FROM station_register
    WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY valid_from DESC, entry_id DESC) = 1
),
-- Ordered pairs of different stations within walking distance.
walks AS (
    SELECT a.station AS station_a, b.station AS station_b,
           2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS metres
    FROM positions a JOIN positions b ON a.station <> b.station
    WHERE metres <= 500
)
