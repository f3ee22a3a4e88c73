WITH counts AS (
    SELECT factor, factor_value, rental_count
    FROM (SELECT *, CAST(hour(ts) AS INT) AS "hour" FROM rentals WHERE rental_count IS NOT NULL)
    UNPIVOT (factor_value FOR factor IN (season, weather, workingday, holiday, "hour"))
),
boxes AS (
    SELECT factor, factor_value, quantile_cont(rental_count, 0.25) AS q1, quantile_cont(rental_count, 0.5) AS q2,
           quantile_cont(rental_count, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM counts
    GROUP BY factor, factor_value
)
SELECT factor, factor_value, count(*) AS n, q1, q2, q3,
       least(q1, min(rental_count) FILTER (rental_count >= low)) AS whisker_low,
       greatest(q3, max(rental_count) FILTER (rental_count <= high)) AS whisker_high,
       count(*) FILTER (rental_count NOT BETWEEN low AND high) AS outliers
FROM counts JOIN boxes USING (factor, factor_value)
GROUP BY factor, factor_value, q1, q2, q3
