WITH readings AS (
    SELECT * FROM ${rental_measures}
    WHERE reading IS NOT NULL AND column_name IN ('rental_count', 'temp_c', 'humidity', 'windspeed')
),
grid AS (
    SELECT column_name, stddev_samp(reading) * pow(count(*), -0.2) AS h, min(reading) - 3 * h AS first_x,
           max(reading) + 3 * h AS last_x, unnest(range(100)) AS point_no
    FROM readings
    GROUP BY column_name
    HAVING min(reading) < max(reading)
),
curve AS (
    SELECT column_name, point_no, x, avg(exp(-0.5 * pow((x - reading) / h, 2)) / (h * sqrt(2 * pi()))) AS height
    FROM (SELECT *, first_x + point_no * (last_x - first_x) / 99 AS x FROM grid) JOIN readings USING (column_name)
    GROUP BY ALL
)
SELECT column_name, CAST(point_no AS INT) AS point_no, x, CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density
FROM curve
