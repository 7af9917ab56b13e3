SELECT station, count(*) AS n
FROM feed_runouts
WHERE station = 'Quillmaker''s Park'
GROUP BY station
