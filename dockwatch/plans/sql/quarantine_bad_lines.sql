SELECT s.line_id, s.file_name, s.line, len(s.f)::INTEGER AS field_count,
       CASE WHEN len(s.f) <> 7 THEN 'field_count'
            WHEN p.station = '' THEN 'no_station'
            WHEN p.ts IS NULL THEN 'bad_time'
            WHEN p.stock IS NULL THEN 'bad_bikes'
       END AS reason
FROM split_lines s LEFT JOIN parsed p USING (line_id)
WHERE reason IS NOT NULL
