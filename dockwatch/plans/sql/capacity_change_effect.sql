WITH known AS (
    SELECT station, valid_from, arg_max(capacity, entry_id) AS capacity
    FROM station_register
    WHERE capacity IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT station, valid_from AS changed_at,
           lag(capacity) OVER (PARTITION BY station ORDER BY valid_from) AS old_capacity,
           capacity AS new_capacity
    FROM known
    QUALIFY old_capacity <> new_capacity
),
around AS (
    SELECT c.*, n, valid, d.station = c.station AS own, obs_date < changed_at::DATE AS earlier
    FROM changes c JOIN station_days d ON abs(obs_date - changed_at::DATE) BETWEEN 1 AND 7
),
rates AS (
    SELECT * EXCLUDE (n, valid), sum(n) / sum(valid) AS rate FROM around GROUP BY ALL
)
SELECT station, changed_at, old_capacity, new_capacity,
       max(rate) FILTER (own AND earlier) AS rate_before,
       max(rate) FILTER (own AND NOT earlier) AS rate_after,
       max(rate) FILTER (NOT own AND earlier) AS others_before,
       max(rate) FILTER (NOT own AND NOT earlier) AS others_after,
       (rate_after - rate_before) - (others_after - others_before) AS effect
FROM rates
GROUP BY station, changed_at, old_capacity, new_capacity
HAVING count(*) FILTER (own) = 2
