WITH features AS ${rental_features}
SELECT profile, CAST(slot AS INT) AS slot, series, count(*) AS n, avg(demand) AS mean,
       1.96 * stddev_samp(demand) / sqrt(count(*)) AS margin
FROM (
    SELECT 'rider' AS profile, hour(ts) AS slot, 'casual' AS series, casual AS demand FROM rentals
    UNION ALL SELECT 'rider', hour(ts), 'registered', registered FROM rentals
    UNION ALL SELECT 'weekday', hour(ts), strftime(ts, '%a'), rental_count FROM rentals
    UNION ALL SELECT 'season', hour(ts), season_name, rental_count FROM features
    UNION ALL SELECT 'weather', hour(ts), weather_name, rental_count FROM features
    UNION ALL SELECT 'month', month(ts), 'all', rental_count FROM rentals
)
WHERE slot IS NOT NULL AND series IS NOT NULL AND demand IS NOT NULL
GROUP BY ALL
