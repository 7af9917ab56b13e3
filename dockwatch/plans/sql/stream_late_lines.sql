WITH cutoffs AS (
    SELECT file_name,
           max(max(ts)) OVER (
               ORDER BY arrived_at, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - INTERVAL 60 MINUTE AS cutoff
    FROM feed_files LEFT JOIN timed_feed_runouts USING (file_name)
    GROUP BY file_name, arrived_at
)
SELECT file_name, cutoff, count(ts) FILTER (cutoff IS NULL OR ts >= cutoff) AS on_time,
       count(ts) FILTER (ts < cutoff) AS late
FROM cutoffs LEFT JOIN timed_feed_runouts USING (file_name)
GROUP BY ALL
