SELECT d.station, d.obs_date, d.n, count(*)::INTEGER AS days_seen,
       sum(w.valid)::BIGINT AS week_valid, sum(w.n)::BIGINT AS week_n,
       week_n / week_valid AS week_rate
FROM station_days d
JOIN station_days w ON w.station = d.station AND w.obs_date BETWEEN d.obs_date - 6 AND d.obs_date
GROUP BY d.station, d.obs_date, d.n
