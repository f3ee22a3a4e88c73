SELECT *
FROM (
    SELECT continent, 'y' || year_no AS heading,
           unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS statistic,
           unnest([count(cell), avg(cell), stddev_samp(cell), min(cell), quantile_cont(cell, 0.25),
                   quantile_cont(cell, 0.5), quantile_cont(cell, 0.75), max(cell)]) AS figure
    FROM ${continent_cells}
    GROUP BY continent, year_no
)
PIVOT (max(figure) FOR heading IN (
    'y1990', 'y1991', 'y1992', 'y1993', 'y1994', 'y1995', 'y1996', 'y1997', 'y1998', 'y1999', 'y2000'))
