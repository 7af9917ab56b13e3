WITH RECURSIVE links AS (
    SELECT * FROM station_aliases WHERE old_name <> new_name
),
edges AS (
    SELECT old_name AS a, new_name AS b FROM links UNION SELECT new_name, old_name FROM links
),
counts AS (
    SELECT station AS spelling, count(*) AS runout_count FROM runouts GROUP BY station
),
reached(spelling, other) AS (
    SELECT spelling, spelling FROM counts
    UNION
    SELECT spelling, b FROM reached JOIN edges ON a = other
),
current_names AS (
    SELECT spelling, first(new_name ORDER BY changed_at DESC, new_name) AS current_name
    FROM reached JOIN links ON new_name = other
    GROUP BY spelling
)
SELECT coalesce(current_name, spelling) AS station, count(*) AS spellings,
       sum(runout_count)::BIGINT AS n, rank() OVER (ORDER BY sum(runout_count) DESC) AS place
FROM counts LEFT JOIN current_names USING (spelling)
GROUP BY station
