SELECT w.batch_id, station, count(*) AS n,
       rank() OVER (PARTITION BY w.batch_id ORDER BY count(*) DESC) AS place
FROM batches w
JOIN batches b ON b.batch_id BETWEEN w.batch_id - 1 AND w.batch_id
JOIN feed_runouts r ON r.file_name = b.file_name
GROUP BY w.batch_id, station
