SELECT station, date_trunc('hour', ts) AS hour_start, count(*) AS step_count,
       coalesce(sum(-change) FILTER (change BETWEEN -4 AND -1), 0)::BIGINT AS taken,
       coalesce(sum(change) FILTER (change BETWEEN 1 AND 4), 0)::BIGINT AS returned,
       coalesce(sum(-change) FILTER (change <= -5), 0)::BIGINT AS bulk_out,
       coalesce(sum(change) FILTER (change >= 5), 0)::BIGINT AS bulk_in
FROM (
    SELECT station, ts, bikes - lag(bikes) OVER w AS change
    FROM levels
    WINDOW w AS (PARTITION BY station ORDER BY ts)
    QUALIFY ts <= lag(ts) OVER w + INTERVAL 600 SECOND
)
GROUP BY ALL
