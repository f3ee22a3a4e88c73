WITH dated AS (
    SELECT ticker, TRY_CAST(news_date[:10] AS DATE) AS news_day, tone, positive_tone, negative_tone, article_id
    FROM news_articles JOIN companies ON company_id = ticker
    WHERE regexp_full_match(news_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
      AND news_date NOT LIKE '0000%'
),
days AS (
    SELECT ticker, CAST(unnest(generate_series(min(news_day), max(news_day), INTERVAL 1 DAY)) AS DATE) AS news_day
    FROM dated
    GROUP BY ticker
)
SELECT ticker, news_day, articles, CASE WHEN abs(COLUMNS('mean_.*')) < 1e-9 THEN 0 ELSE COLUMNS('mean_.*') END
FROM (
    SELECT ticker, news_day, count(article_id) AS articles,
           avg(tone) FILTER (isfinite(tone)) AS mean_tone,
           avg(positive_tone) FILTER (isfinite(positive_tone)) AS mean_positive,
           avg(negative_tone) FILTER (isfinite(negative_tone)) AS mean_negative
    FROM days LEFT JOIN dated USING (ticker, news_day)
    GROUP BY ticker, news_day
)
