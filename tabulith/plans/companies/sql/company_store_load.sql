WITH checked AS (
    SELECT ticker, CASE
        WHEN length(ticker) > 5 OR length(company_name) > 100 OR length(sector) > 100 THEN 'too_long'
        WHEN controversy_assessment NOT IN ('No Controversy', 'Low Controversy', 'Moderate Controversy',
                                            'High Controversy', 'Very High Controversy') THEN 'bad_label'
        WHEN row_number() OVER (PARTITION BY company_name ORDER BY ticker) > 1 THEN 'repeated_name'
    END AS reason
    FROM companies
)
SELECT 'companies' AS table_name, ticker AS row_key, reason FROM checked
UNION ALL
SELECT 'news_articles', CAST(article_id AS VARCHAR), CASE
    WHEN length(company_id) > 5 OR length(news_date) > 25 OR length(source_name) > 100 OR length(org_name) > 100
        THEN 'too_long'
    WHEN company_id IS NOT NULL AND company_id NOT IN (SELECT ticker FROM checked WHERE reason IS NULL)
        THEN 'unknown_company'
END
FROM news_articles
