SELECT continent, year_no, count(DISTINCT country) AS countries, min(cell) AS lowest, max(cell) AS highest
FROM ${continent_cells}
WHERE cell IS NOT NULL
GROUP BY continent, year_no
