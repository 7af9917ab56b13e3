WITH empty_sets AS (
    SELECT station, list(DISTINCT time_bucket(INTERVAL 5 MINUTE, ts)) AS intervals
    FROM runouts
    GROUP BY station
)
SELECT station_a, station_b, metres, len(list_intersect(a.intervals, b.intervals)) AS together,
       together / len(list_distinct(a.intervals || b.intervals)) AS overlap
FROM walks
JOIN empty_sets a ON a.station = station_a
JOIN empty_sets b ON b.station = station_b
WHERE station_a < station_b AND together > 0
