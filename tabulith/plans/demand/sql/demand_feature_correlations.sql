WITH hours AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no,
           CAST(COLUMNS(* EXCLUDE (station_id, ts, season_name, weather_name, usable)) AS DOUBLE)
    FROM (SELECT * FROM ${rental_features} WHERE rental_count IS NOT NULL UNION ALL BY NAME SELECT NULL AS ts)
),
readings AS MATERIALIZED (
    SELECT * FROM hours UNPIVOT INCLUDE NULLS (reading FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
),
pairs AS (
    SELECT x.column_name AS x_column, y.column_name AS y_column, count(x.reading + y.reading) AS n,
           count(DISTINCT x.reading) FILTER (y.reading IS NOT NULL) > 1 AS x_varies,
           count(DISTINCT y.reading) FILTER (x.reading IS NOT NULL) > 1 AS y_varies,
           CASE WHEN x_varies AND y_varies THEN corr(y.reading, x.reading) END AS r
    FROM readings AS x JOIN readings AS y USING (row_no)
    GROUP BY 1, 2
)
SELECT x_column, y_column, n, CASE WHEN abs(r) < 1e-9 THEN 0 ELSE r END AS correlation FROM pairs
