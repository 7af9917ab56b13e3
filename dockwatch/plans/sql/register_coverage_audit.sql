SELECT station, count(received_at) AS n, min(received_at) AS first_received,
       max(received_at) AS last_received, min(valid_from) AS registered_from,
       CASE WHEN registered_from IS NULL THEN 'unregistered'
            WHEN n = 0 THEN 'never_seen'
            WHEN registered_from > first_received THEN 'registered_late'
            ELSE 'covered'
       END AS finding
FROM (
    SELECT station, received_at FROM readings WHERE station IS NOT NULL
    UNION ALL BY NAME
    SELECT station, valid_from FROM station_register
)
GROUP BY station
