WITH reports AS (
    SELECT file_name,
           string_agg(coalesce(page_text, ''), chr(10) ORDER BY page_no)
               .regexp_replace('[^\x09-\x0d -~]', '', 'g')
               .replace(chr(10) || ' ', '  ')
               .replace('.' || chr(10), '.' || chr(1))
               .replace(chr(10), ' ')
               .string_split(chr(1)) AS pieces
    FROM (SELECT DISTINCT file_name, page_no, page_text FROM report_pages)
    GROUP BY file_name
),
cleaned AS (
    SELECT file_name, piece_no,
           piece.regexp_replace('^[[:space:]]?[0-9]+', '')
                .regexp_replace('^[[:space:]]+|[[:space:]]+$', '', 'g')
                .regexp_replace('[[:space:]]?-[[:space:]]?', '-', 'g')
                .regexp_replace('[[:space:]]([,:;.])', '\1', 'g')
                .regexp_replace('[0-9]{5,}', ' ', 'g')
                .regexp_replace('[A-Za-z0-9./?:@_=#-]+\.[A-Za-z]{2,6}[A-Za-z0-9.&/?:@_=#-]*', ' ', 'g')
                .regexp_replace('[[:space:]]+', ' ', 'g')
                .trim() AS paragraph
    FROM (SELECT file_name, unnest(pieces) AS piece, unnest(range(len(pieces))) AS piece_no FROM reports)
)
SELECT file_name,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY piece_no) - 1 AS INT) AS paragraph_no,
       paragraph
FROM cleaned
WHERE paragraph <> ''
