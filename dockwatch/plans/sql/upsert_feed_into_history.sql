WITH stored AS (
    SELECT * FROM identified
    QUALIFY row_number() OVER (PARTITION BY station, ts ORDER BY reading_id DESC) = 1
),
fed AS (
    SELECT * FROM parsed
    WHERE station <> '' AND ts IS NOT NULL AND stock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station, ts ORDER BY file_name DESC, line_id DESC) = 1
)
SELECT station, ts AS observed_at,
       coalesce(fed.status, stored.status) AS status, coalesce(fed.stock, stored.bikes) AS bikes,
       CASE WHEN stored.reading_id IS NULL THEN 'inserted'
            WHEN fed.line_id IS NULL THEN 'kept'
            WHEN fed.status = stored.status AND fed.stock = stored.bikes THEN 'unchanged'
            ELSE 'updated'
       END AS outcome
FROM stored FULL JOIN fed USING (station, ts)
