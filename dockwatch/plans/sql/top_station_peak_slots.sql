WITH chosen AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, station))::INTEGER AS place,
           station, count(*) AS total
    FROM runouts
    GROUP BY station
    QUALIFY place <= 10
),
stretches AS (
    SELECT dayname(t) || '_' || hour(t) AS first_slot, isodow(t) * 24 + hour(t) AS first_hour
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) AS any_week(t)
)
SELECT place, station, total, first_slot, count(*) AS n, count(*) / total * 100 AS pct
FROM chosen
JOIN runouts USING (station)
JOIN stretches ON (isodow(ts) * 24 + hour(ts) - first_hour + 168) % 168 < 3
GROUP BY place, station, total, first_slot, first_hour
QUALIFY row_number() OVER (PARTITION BY station ORDER BY count(*) DESC, first_hour) = 1
