SELECT grain, district, station, count(*) AS valid, count(*) FILTER (bikes = 0) AS n,
       n / valid AS rate
FROM (
    SELECT 'station' AS grain, district, station, bikes FROM registered
    UNION ALL
    SELECT 'district', district, NULL, bikes FROM registered
    UNION ALL
    SELECT 'network', NULL, NULL, bikes FROM registered
)
GROUP BY grain, district, station
