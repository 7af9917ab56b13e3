SELECT file_name, arrived_at, count(l.line) AS line_count,
       count(l.line) - count(p.station) AS malformed,
       count(l.line) - count(DISTINCT l.line) AS repeated,
       count(DISTINCT p.station) AS stations,
       count(p.station) - count(p.ts) AS bad_times,
       min(p.ts) AS first_ts, max(p.ts) AS last_ts
FROM feed_files
FULL JOIN feed_lines l USING (file_name)
LEFT JOIN (SELECT line_id, station, ts FROM parsed) p USING (line_id)
GROUP BY ALL
