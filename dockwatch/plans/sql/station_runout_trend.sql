SELECT station, count(*) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       avg(y) AS mean_rate
FROM (
    SELECT station, obs_date - DATE '2017-03-20' AS x, n / valid AS y
    FROM station_days
    WHERE valid >= 6
)
GROUP BY station
HAVING points >= 3
