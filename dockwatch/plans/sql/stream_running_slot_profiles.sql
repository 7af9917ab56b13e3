SELECT *, (sum(n) OVER (PARTITION BY station))::BIGINT AS total, n / total * 100 AS pct
FROM (SELECT station, slot, count(*) AS n FROM timed_feed_runouts GROUP BY ALL)
