SELECT station, slot, n, (sum(n) OVER (PARTITION BY station))::BIGINT AS total,
       n / total * 100 AS pct,
       (rank() OVER (PARTITION BY station ORDER BY n DESC))::INTEGER AS place
FROM (SELECT station, slot, count(*) AS n FROM runouts GROUP BY ALL)
