WITH slots AS (
    SELECT dayname(t) || '_' || hour(t) AS slot
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) AS any_week(t)
)
SELECT slot, count(bikes) AS valid, count(*) FILTER (bikes = 0) AS n,
       count(DISTINCT station) FILTER (bikes = 0) AS stations, n / nullif(valid, 0) AS rate
FROM slots LEFT JOIN valid_rows USING (slot)
GROUP BY slot
