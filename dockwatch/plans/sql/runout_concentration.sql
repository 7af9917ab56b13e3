SELECT station, row_number() OVER w AS place, n, (sum(n) OVER w)::BIGINT AS running_n,
       running_n / sum(n) OVER () * 100 AS running_pct
FROM (SELECT station, count(*) AS n FROM runouts GROUP BY station)
WINDOW w AS (ORDER BY n DESC, station)
