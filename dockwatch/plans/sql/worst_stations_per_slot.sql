SELECT slot, (row_number() OVER (PARTITION BY slot ORDER BY n DESC, station))::INTEGER AS place,
       station, n, n / sum(n) OVER (PARTITION BY slot) * 100 AS pct
FROM (SELECT slot, station, count(*) AS n FROM runouts GROUP BY ALL)
QUALIFY place <= 10
