SELECT sheet, country, CAST(substr(heading, 2) AS INT) AS year_no, CASE WHEN isfinite(cell) THEN cell END AS cell
FROM indicator_sheets UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('^y[0-9]{4}$')))
