SELECT * EXCLUDE (line, ts, stock) FROM feed_runouts WHERE station = 'Quillmaker''s Park'
