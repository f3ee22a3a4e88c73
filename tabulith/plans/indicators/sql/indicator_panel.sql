WITH cells AS (SELECT * FROM ${indicator_cells} WHERE cell IS NOT NULL AND year_no BETWEEN 1950 AND 2015)
SELECT country, year_no, f.cell AS fertility_rate, p.cell AS population, l.cell AS life_expectancy
FROM cells AS f JOIN cells AS p USING (country, year_no) JOIN cells AS l USING (country, year_no)
WHERE f.sheet = 'fertility_rate' AND p.sheet = 'population' AND l.sheet = 'life_expectancy'
