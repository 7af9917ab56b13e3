SELECT batch_id, file_name, station, count(*) AS n,
       rank() OVER (PARTITION BY batch_id ORDER BY count(*) DESC) AS place
FROM batches JOIN feed_runouts USING (file_name)
GROUP BY batch_id, file_name, station
