SELECT *, (sum(n) OVER (PARTITION BY station ORDER BY run_no))::BIGINT AS total
FROM (
    SELECT CASE WHEN file_name < 'readings_20170501.csv' THEN 1 ELSE 2 END AS run_no,
           station, count(*) AS n
    FROM feed_runouts
    GROUP BY ALL
)
