SELECT station, sum(stock)::BIGINT AS total, count(*) AS n, sum(stock) / count(*) AS mean
FROM parsed
WHERE status = '0' AND stock IS NOT NULL
GROUP BY station
