WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY ts)
              - row_number() OVER (PARTITION BY station, bikes ORDER BY ts) AS run
    FROM levels
),
steps AS (
    SELECT count(*) OVER r >= 12 AND max(ts) OVER r >= min(ts) OVER r + INTERVAL 24 HOUR AS frozen,
           station, ts, bikes, bikes - lead(bikes) OVER w AS fall,
           epoch_us(lead(ts) OVER w) - epoch_us(ts) AS micros
    FROM runs
    WINDOW w AS (PARTITION BY station ORDER BY ts), r AS (PARTITION BY station, bikes, run)
    QUALIFY micros <= 600000000
),
districts AS (
    SELECT station, first(district ORDER BY valid_from DESC, entry_id DESC) AS last_district
    FROM station_register
    WHERE district IS NOT NULL
    GROUP BY station
),
slots AS (
    SELECT station, dayname(ts) AS weekday, hour(ts)::INTEGER AS hour_of_day,
           coalesce(last_district, 'unknown') AS district, isodow(ts) > 5 AS weekend,
           coalesce(sum(micros) FILTER (bikes > 0 AND NOT frozen), 0) / 3.6e9 AS stocked_hours,
           coalesce(sum(micros) FILTER (bikes = 0 AND NOT frozen), 0) / 3.6e9 AS empty_hours,
           coalesce(sum(micros) FILTER (frozen), 0) / 3.6e9 AS frozen_hours,
           coalesce(sum(fall) FILTER (fall BETWEEN 1 AND 4 AND NOT frozen), 0)::BIGINT AS rentals
    FROM steps LEFT JOIN districts USING (station)
    GROUP BY ALL
),
rates AS (
    SELECT *,
           coalesce(sum(rentals) OVER pool / nullif(sum(stocked_hours) OVER pool, 0), 0) AS pooled,
           (sum(rentals) OVER own + pooled) / (sum(stocked_hours) OVER own + 1) AS usual
    FROM slots
    WINDOW pool AS (PARTITION BY district, hour_of_day, weekend),
           own AS (PARTITION BY station, hour_of_day, weekend)
)
SELECT * EXCLUDE (weekend, pooled, usual), (rentals + usual) / (stocked_hours + 1) AS rental_rate,
       rental_rate * empty_hours AS lost_rentals
FROM rates
