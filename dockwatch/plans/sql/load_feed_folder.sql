WITH checked AS (
    SELECT s.file_name, row_number() OVER (PARTITION BY s.file_name ORDER BY line_id) AS line_no,
           CASE WHEN len(f) <> 7 THEN 'field_count' WHEN station = '' THEN 'no_station'
                WHEN ts IS NULL THEN 'bad_time' WHEN stock IS NULL THEN 'bad_bikes' END AS reason,
           status, station, ts, stock
    FROM split_lines s LEFT JOIN parsed USING (line_id)
)
SELECT file_name, line_no, if(row_number() OVER rivals = 1, 'current', 'superseded') AS outcome,
       status, station, ts AS observed_at, stock AS bikes
FROM checked
WHERE reason IS NULL
WINDOW rivals AS (PARTITION BY station, ts ORDER BY file_name DESC, line_no DESC)
UNION ALL
SELECT file_name, line_no, reason, NULL, NULL, NULL, NULL FROM checked WHERE reason IS NOT NULL
