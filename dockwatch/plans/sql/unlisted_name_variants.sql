WITH RECURSIVE proposals AS (
    SELECT station AS variant, count(*) AS n,
           first(station) OVER (
               PARTITION BY lower(nfc_normalize(replace(
                   trim(regexp_replace(station, '[\t\p{Zs}]+', ' ', 'g')), chr(8217), chr(39))))
               ORDER BY count(*) DESC, station
           ) AS usual
    FROM readings
    WHERE station IS NOT NULL
    GROUP BY station
),
edges AS (
    SELECT old_name AS a, new_name AS b FROM station_aliases
    UNION
    SELECT new_name, old_name FROM station_aliases
),
reached(origin, other) AS (
    SELECT variant, variant FROM proposals
    UNION
    SELECT origin, b FROM reached JOIN edges ON a = other
)
SELECT variant, usual AS station, n
FROM proposals ANTI JOIN reached ON origin = variant AND other = usual
