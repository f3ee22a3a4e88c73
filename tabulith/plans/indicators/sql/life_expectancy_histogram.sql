WITH cells AS (
    SELECT year_no, avg(cell) AS cell
    FROM ${indicator_cells}
    WHERE sheet = 'life_expectancy' AND cell IS NOT NULL AND country IS NOT NULL
    GROUP BY country, year_no
),
bins AS (
    SELECT year_no, bin, lowest + bin * span / 10 AS lo, lowest + (bin + 1) * span / 10 AS hi
    FROM (
        SELECT year_no, min(cell) AS lowest, max(cell) - min(cell) AS span, unnest(range(10)) AS bin
        FROM cells
        GROUP BY year_no
    )
)
SELECT year_no, CAST(bin AS INT) AS bin, lo, hi,
       count(*) FILTER (cell >= lo - 1e-9 AND (cell < hi - 1e-9 OR bin = 9)) AS countries
FROM bins JOIN cells USING (year_no)
GROUP BY ALL
