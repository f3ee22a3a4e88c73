SELECT column_name, count(reading) AS n, sum(reading) AS total, avg(reading) AS mean,
       var_samp(reading) AS variance, stddev_samp(reading) AS deviation, min(reading) AS minimum,
       quantile_cont(reading, 0.1) AS p10, quantile_cont(reading, 0.25) AS p25,
       quantile_cont(reading, 0.5) AS p50, quantile_cont(reading, 0.75) AS p75,
       quantile_cont(reading, 0.9) AS p90, max(reading) AS maximum
FROM ${rental_measures}
GROUP BY column_name
