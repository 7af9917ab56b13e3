WITH offers AS (
    SELECT station_a AS station, interval_start, station_b AS nearest, metres, bikes
    FROM walks JOIN interval_levels ON station = station_b
    WHERE bikes > 0
    QUALIFY row_number() OVER (
        PARTITION BY station_a, interval_start ORDER BY round(metres, 6), station_b) = 1
)
SELECT station, interval_start, o.nearest, o.metres, o.bikes
FROM interval_levels e LEFT JOIN offers o USING (station, interval_start)
WHERE e.bikes = 0
