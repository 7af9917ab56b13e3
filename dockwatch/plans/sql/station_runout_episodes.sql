SELECT station, start_ts, end_ts, n
FROM episodes
WHERE source = 'feed' AND station = 'Quillmaker''s Park'
