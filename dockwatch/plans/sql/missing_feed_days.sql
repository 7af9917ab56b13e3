WITH daily AS (
    SELECT try_strptime(file_name[10:17], '%Y%m%d') AS midnight
    FROM feed_files
    WHERE regexp_full_match(file_name, 'readings_\d{8}\.csv') AND file_name[10:13] <> '0000'
),
calendar AS (
    SELECT midnight::DATE AS feed_date, strftime(midnight, 'readings_%Y%m%d.csv') AS daily_name
    FROM (
        SELECT unnest(generate_series(min(midnight), max(midnight), INTERVAL 1 DAY)) AS midnight
        FROM daily
    )
)
SELECT feed_date, daily_name IN (SELECT file_name FROM feed_files) AS has_file,
       count(*) FILTER (file_name = daily_name) AS in_file,
       count(*) FILTER (file_name <> daily_name) AS elsewhere
FROM calendar LEFT JOIN parsed ON ts::DATE = feed_date
GROUP BY feed_date, daily_name
