WITH changes AS (
    SELECT * FROM kept_entries
    WINDOW w AS (PARTITION BY station ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1
         OR district IS DISTINCT FROM lag(district) OVER w
         OR capacity IS DISTINCT FROM lag(capacity) OVER w
)
SELECT station, valid_from, lead(valid_from) OVER p AS valid_to,
       (row_number() OVER p)::INTEGER AS version_no, district, capacity
FROM changes
WINDOW p AS (PARTITION BY station ORDER BY valid_from)
