WITH marks AS (
    SELECT DISTINCT station, ts, ts + INTERVAL 300 SECOND AS stop FROM runouts
),
moments AS (
    SELECT ts AS peak_ts FROM marks UNION SELECT (ts::DATE + 1)::TIMESTAMP FROM marks
)
SELECT peak_ts::DATE AS obs_date, count(DISTINCT station) AS peak_stations, peak_ts
FROM moments JOIN marks ON ts <= peak_ts AND peak_ts < stop
GROUP BY peak_ts
QUALIFY row_number() OVER (PARTITION BY obs_date ORDER BY peak_stations DESC, peak_ts) = 1
