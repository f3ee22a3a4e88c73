SELECT word, bool_or(source = 'general') AS is_general, bool_or(source = 'domain') AS is_domain,
       bool_or(source = 'name') AS is_name
FROM (
    SELECT word, 'general' AS source FROM lexicon WHERE is_stop
    UNION ALL
    SELECT unnest(['plc', 'group', 'target', 'track', 'capital', 'holding', 'annualreport', 'esg', 'bank', 'report',
                   'long', 'make', 'table', 'content', 'letter', 'ceo', 'about', 'united', 'states', 'scope']), 'domain'
    UNION ALL
    SELECT unnest(regexp_extract_all(lower(company_name), '[^[:space:]]+')), 'name'
    FROM companies SEMI JOIN ${company_name_lookup} USING (ticker)
)
GROUP BY word
