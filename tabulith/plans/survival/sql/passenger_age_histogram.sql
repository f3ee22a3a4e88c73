WITH known AS (
    SELECT sex, survived, age, CASE survived WHEN 1 THEN 18 ELSE 40 END AS k
    FROM passengers
    WHERE isfinite(age) AND survived IN (0, 1) AND sex IN ('female', 'male')
),
bins AS (
    SELECT sex, survived, bin, youngest + bin * span / k AS lo, youngest + (bin + 1) * span / k AS hi
    FROM (
        SELECT sex, survived, k, min(age) AS youngest, max(age) - min(age) AS span, unnest(range(k)) AS bin
        FROM known
        GROUP BY sex, survived, k
    )
)
SELECT sex, survived, CAST(bin AS INT) AS bin, lo, hi,
       count(*) FILTER (age >= lo - 1e-9 AND (age < hi - 1e-9 OR bin = k - 1)) AS passenger_count
FROM bins JOIN known USING (sex, survived)
GROUP BY ALL
