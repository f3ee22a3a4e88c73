SELECT article_id, ticker, company_name, source_name,
       CASE WHEN regexp_full_match(news_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 AND news_date NOT LIKE '0000%' THEN TRY_CAST(news_date AS TIMESTAMP) END AS published_at,
       CASE WHEN isfinite(COLUMNS('tone|polarity|word_count')) THEN COLUMNS('tone|polarity|word_count') END
FROM news_articles JOIN companies ON company_id = ticker
