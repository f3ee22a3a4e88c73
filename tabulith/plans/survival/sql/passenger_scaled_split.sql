WITH split AS (
    SELECT passenger_id,
           CASE WHEN md5(CAST(passenger_id AS VARCHAR))[1] IN ('0', '1', '2', '3') THEN 'test' ELSE 'train' END
               AS split_name,
           CASE WHEN isfinite(age) THEN age END AS age,
           CASE WHEN isfinite(fare) THEN fare END AS fare
    FROM passengers
),
learned AS (
    SELECT median(age) AS mid_age, min(age) AS min_age, max(age) - min(age) AS age_span,
           median(fare) AS mid_fare, min(fare) AS min_fare, max(fare) - min(fare) AS fare_span
    FROM split
    WHERE split_name = 'train'
)
SELECT passenger_id, split_name,
       coalesce(age, mid_age) AS age_filled,
       CASE WHEN age_span = 0 THEN 0 ELSE (age_filled - min_age) / age_span END AS age_scaled,
       coalesce(fare, mid_fare) AS fare_filled,
       CASE WHEN fare_span = 0 THEN 0 ELSE (fare_filled - min_fare) / fare_span END AS fare_scaled
FROM split, learned
