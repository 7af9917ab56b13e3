SELECT file_name, line FROM feed_lines
