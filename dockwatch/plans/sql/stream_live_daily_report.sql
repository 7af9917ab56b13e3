SELECT station, ts::DATE AS obs_date, count(*) AS polls, count(*) FILTER (stands) AS n,
       count(*) FILTER (ever AND NOT stands) AS withdrawn
FROM (
    SELECT station, ts, last(status = '0' AND bikes = '0' ORDER BY file_name, line_id) AS stands,
           bool_or(status = '0' AND bikes = '0') AS ever
    FROM parsed
    WHERE station <> '' AND ts IS NOT NULL AND stock IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
