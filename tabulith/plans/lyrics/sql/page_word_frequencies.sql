SELECT word, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, word) <= 10 AS in_top_ten
FROM (
    SELECT unnest(regexp_extract_all(regexp_replace(html, '<[^>\n]*>', '', 'g'), '[A-Za-z]{6,}')) AS word
    FROM pages
)
GROUP BY word
