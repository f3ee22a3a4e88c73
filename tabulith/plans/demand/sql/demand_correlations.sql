WITH readings AS MATERIALIZED (
    SELECT * FROM ${rental_measures} WHERE column_name IN ('rental_count', 'temp_c', 'humidity', 'windspeed')
),
fitted AS (
    SELECT x.column_name AS x_column, y.column_name AS y_column, count(x.reading + y.reading) AS n,
           count(DISTINCT x.reading) FILTER (y.reading IS NOT NULL) > 1 AS x_varies,
           count(DISTINCT y.reading) FILTER (x.reading IS NOT NULL) > 1 AS y_varies,
           CASE WHEN x_varies AND y_varies THEN corr(y.reading, x.reading) END AS r,
           CASE WHEN x_varies THEN regr_slope(y.reading, x.reading) END AS b,
           CASE WHEN x_varies THEN regr_intercept(y.reading, x.reading) END AS a
    FROM readings AS x JOIN readings AS y USING (row_no)
    GROUP BY 1, 2
)
SELECT x_column, y_column, n,
       CASE WHEN abs(r) < 1e-9 THEN 0 ELSE r END AS correlation,
       CASE WHEN abs(b) < 1e-9 THEN 0 ELSE b END AS slope,
       CASE WHEN abs(a) < 1e-9 THEN 0 ELSE a END AS intercept
FROM fitted
