SELECT slot, n, (sum(n) OVER ())::BIGINT AS total, n / total * 100 AS pct
FROM (
    SELECT slot, count(*) AS n
    FROM timed_feed_runouts
    WHERE ends_with(file_name, '.csv') AND station = 'Quillmaker''s Park'
    GROUP BY slot
)
