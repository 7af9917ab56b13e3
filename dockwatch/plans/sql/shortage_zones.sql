WITH RECURSIVE short AS (
    SELECT station, sum(n) AS runout_count
    FROM station_days JOIN positions USING (station)
    GROUP BY station
    HAVING runout_count >= 10 AND runout_count * 10 >= sum(valid)
),
reached(station, other) AS (
    SELECT station, station FROM short
    UNION
    SELECT r.station, w.station_b
    FROM reached r JOIN walks w ON w.station_a = r.other JOIN short s ON s.station = w.station_b
)
SELECT r.station, min(r.other) AS zone_name, count(*) AS zone_stations,
       sum(s.runout_count)::BIGINT AS zone_n
FROM reached r JOIN short s ON s.station = r.other
GROUP BY r.station
