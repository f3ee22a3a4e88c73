SELECT file_name, company, min(ticker) AS ticker, count(ticker) AS matches
FROM (SELECT file_name, min(company) AS company FROM report_pages GROUP BY file_name)
LEFT JOIN companies ON lower(company_name) LIKE lower(company)
GROUP BY file_name, company
