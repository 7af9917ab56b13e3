WITH RECURSIVE transitions AS (
    SELECT a.station, least(a.bikes, 10) AS stock, least(b.bikes, 10) AS target, count(*) AS seen
    FROM interval_levels a
    JOIN interval_levels b
      ON a.station = b.station AND b.interval_start = a.interval_start + INTERVAL 5 MINUTE
    WHERE a.bikes > 0
    GROUP BY ALL
),
starts AS (
    SELECT station, stock, sum(seen)::BIGINT AS moves FROM transitions GROUP BY ALL
),
walk(station, origin, step, reached, chance) AS (
    SELECT station, stock, 0, stock, 1::DOUBLE FROM starts
    UNION ALL
    SELECT w.station, w.origin, w.step + 1, t.target, sum(w.chance * t.seen / s.moves)
    FROM walk w
    JOIN transitions t ON t.station = w.station AND t.stock = w.reached
    JOIN starts s ON s.station = t.station AND s.stock = t.stock
    WHERE w.step < 12
    GROUP BY w.station, w.origin, w.step, t.target
)
SELECT s.station, s.stock, s.moves, coalesce(sum(w.chance) FILTER (w.reached = 0), 0) AS chance
FROM starts s JOIN walk w ON w.station = s.station AND w.origin = s.stock
GROUP BY ALL
