WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT DISTINCT NULL, item_id, false, text FROM benchmark
), counted AS (
    SELECT doc_id, item_id, is_document, term, count(*) AS tf
    FROM (
        SELECT *, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT doc_id, term, tf, sum(tf) OVER (PARTITION BY doc_id) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM counted WHERE is_document
), corpus AS (
    SELECT count(DISTINCT doc_id) AS size, sum(tf) AS total FROM postings
), scores AS (
    SELECT item_id, postings.doc_id, CAST(sum(
        asked.tf * CAST(floor(1000 * ln((2 * size + 2) / (2 * df + 1))) AS BIGINT)
        * (1000000000 * postings.tf // (1000 * postings.tf + 12 * (75 + 25 * n * size // total)))
    ) AS BIGINT) AS score
    FROM postings JOIN counted AS asked USING (term), corpus
    WHERE NOT is_document
    GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
