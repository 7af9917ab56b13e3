WITH covered AS (
    SELECT request_id, ts, greatest(coalesce(gap_minutes, 5), 0)::BIGINT * 60000000 AS gap_us,
           epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY request_id ORDER BY ts)) AS pause_us
    FROM report_requests JOIN runouts USING (station)
    WHERE (first_date IS NULL OR obs_date >= first_date)
      AND (last_date IS NULL OR obs_date <= last_date)
)
SELECT request_id, count(ts) AS n,
       count(ts) FILTER (pause_us IS NULL OR pause_us > gap_us) AS episodes,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM report_requests LEFT JOIN covered USING (request_id)
GROUP BY request_id
