SELECT ticker, source_name, articles, CASE WHEN abs(COLUMNS('mean_.*')) < 1e-9 THEN 0 ELSE COLUMNS('mean_.*') END
FROM (
    SELECT ticker, source_name, count(*) AS articles,
           avg(tone) FILTER (isfinite(tone)) AS mean_tone,
           avg(positive_tone) FILTER (isfinite(positive_tone)) AS mean_positive,
           avg(negative_tone) FILTER (isfinite(negative_tone)) AS mean_negative
    FROM news_articles JOIN companies ON company_id = ticker
    GROUP BY ticker, source_name
)
