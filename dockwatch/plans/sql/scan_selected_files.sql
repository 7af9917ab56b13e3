SELECT file_name, line
FROM feed_lines
WHERE regexp_full_match(file_name, 'readings_2017050[1-57]\.csv')
