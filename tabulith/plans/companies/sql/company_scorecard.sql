SELECT ticker, company_name, articles, total AS total_esg,
       60 - total AS total_headroom, 20 - e AS e_headroom, 20 - s AS s_headroom, 20 - g AS g_headroom,
       max(total) OVER () AS max_total, max(e) OVER () AS max_e, max(s) OVER () AS max_s, max(g) OVER () AS max_g,
       CASE controversy_score WHEN 0 THEN 'None' WHEN 1 THEN 'Low' WHEN 2 THEN 'Moderate' WHEN 3 THEN 'High'
                              WHEN 4 THEN 'Very High' WHEN 5 THEN 'Severe' END AS controversy_label
FROM (
    SELECT *,
           CASE WHEN isfinite(total_esg) THEN total_esg END AS total,
           CASE WHEN isfinite(environmental_score) THEN environmental_score END AS e,
           CASE WHEN isfinite(social_score) THEN social_score END AS s,
           CASE WHEN isfinite(governance_score) THEN governance_score END AS g
    FROM companies
)
JOIN (SELECT company_id AS ticker, count(*) AS articles FROM news_articles GROUP BY 1) USING (ticker)
