WITH centred AS (
    SELECT station, obs_date, n, median(n) OVER (PARTITION BY station) AS usual
    FROM station_days
    QUALIFY count(*) OVER (PARTITION BY station) >= 7
)
SELECT *, median(abs(n - usual)) OVER (PARTITION BY station) AS spread,
       (n - usual) / greatest(spread, 1) AS score
FROM centred
QUALIFY score > 3
