SELECT pclass, sex, count(*) AS passenger_count, avg(survived) AS survival_rate,
       1.96 * stddev_samp(survived) / sqrt(count(*)) AS margin
FROM passengers
WHERE survived IN (0, 1)
GROUP BY pclass, sex
