SELECT line_id, status, station,
       TRY_CAST(regexp_extract(longitude, '^-?\d+(\.\d+)?$') AS DOUBLE) AS longitude,
       TRY_CAST(regexp_extract(latitude, '^-?\d+(\.\d+)?$') AS DOUBLE) AS latitude,
       ts AS observed_at, ts::DATE AS obs_date, stock AS bikes,
       TRY_CAST(regexp_extract(docks, '^\d{1,9}$') AS INTEGER) AS docks
FROM parsed
WHERE station <> '' AND ts IS NOT NULL AND stock IS NOT NULL
