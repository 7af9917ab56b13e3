SELECT station, observed_at, status, bikes, docks,
       coalesce(status = '0' AND bikes = 0, false) AS is_empty,
       max(CASE WHEN status = '0' AND bikes > 0 THEN ts END)
           OVER (PARTITION BY station) AS last_stocked_at
FROM identified
QUALIFY row_number() OVER (PARTITION BY station ORDER BY ts DESC, reading_id DESC) = 1
