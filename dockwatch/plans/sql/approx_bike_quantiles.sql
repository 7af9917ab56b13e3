SELECT station, hour_of_day, len(stocks) AS n, stocks[(n + 9) // 10] AS p10,
       stocks[(n + 1) // 2] AS p50, stocks[(n * 9 + 9) // 10] AS p90
FROM (
    SELECT station, hour(ts)::INTEGER AS hour_of_day, list(bikes ORDER BY bikes) AS stocks
    FROM valid_rows
    GROUP BY ALL
)
