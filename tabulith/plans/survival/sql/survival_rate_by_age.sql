WITH known AS (SELECT age, survived FROM passengers WHERE isfinite(age) AND survived IN (0, 1)),
bands AS (
    SELECT band, youngest + band * span / 20 AS lo, youngest + (band + 1) * span / 20 AS hi
    FROM (SELECT min(age) AS youngest, max(age) - min(age) AS span, unnest(range(20)) AS band FROM known)
    WHERE youngest IS NOT NULL
)
SELECT CAST(band AS INT) AS band, lo, hi, count(age) AS passenger_count, avg(survived) AS survival_rate
FROM bands LEFT JOIN known ON (age > lo + 1e-9 OR band = 0) AND age <= hi + 1e-9
GROUP BY ALL
