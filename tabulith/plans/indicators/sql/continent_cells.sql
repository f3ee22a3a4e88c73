SELECT continent, country, year_no, cell
FROM ${indicator_cells} AS cells
JOIN indicator_sheets AS listing USING (country)
WHERE cells.sheet = 'life_expectancy' AND listing.sheet = 'continents' AND continent IS NOT NULL
