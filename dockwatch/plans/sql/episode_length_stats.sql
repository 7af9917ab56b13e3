SELECT slot, len(lengths) AS episodes, list_avg(lengths) AS mean_seconds,
       lengths[(len(lengths) + 1) // 2] AS median_seconds,
       lengths[(len(lengths) * 9 + 9) // 10] AS p90_seconds,
       lengths[-1] AS max_seconds
FROM (
    SELECT dayname(start_ts) || '_' || hour(start_ts) AS slot,
           list(length_seconds ORDER BY length_seconds) AS lengths
    FROM episodes
    WHERE source = 'history'
    GROUP BY ALL
)
