SELECT station, obs_date, count(*) AS n,
       count(*) FILTER (capacity IS NULL) AS unchecked,
       count(*) FILTER (bikes::BIGINT + docks > capacity) AS too_many,
       count(*) FILTER (bikes::BIGINT + docks < capacity) AS too_few,
       count(*) FILTER (bikes::BIGINT + docks = capacity) AS matching
FROM registered
WHERE docks >= 0
GROUP BY ALL
