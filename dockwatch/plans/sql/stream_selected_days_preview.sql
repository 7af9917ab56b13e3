SELECT file_name,
       (row_number() OVER (PARTITION BY file_name ORDER BY n DESC, station))::INTEGER AS place,
       station, n, count(*) OVER (PARTITION BY file_name) > 10 AS has_more
FROM (SELECT file_name, station, count(*) AS n FROM feed_runouts GROUP BY ALL)
WHERE regexp_full_match(file_name, 'readings_2017050[1-57]\.csv')
QUALIFY place <= 10
