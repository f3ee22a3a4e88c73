WITH cells AS (
    SELECT column_name, cell.type_name,
           CASE WHEN cell.type_name <> 'DOUBLE' THEN cell.text
                WHEN cell.text = '-0.0' THEN '0.0'
                WHEN cell.text NOT LIKE '%nan' THEN cell.text END AS text
    FROM (SELECT {type_name: typeof(COLUMNS(*)), text: CAST(COLUMNS(*) AS VARCHAR)} FROM passengers)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       CASE type_name WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(type_name) END AS type_name,
       CAST(coalesce(sum(frequency) FILTER (text IS NULL), 0) AS BIGINT) AS missing,
       CAST(coalesce(sum(frequency) FILTER (text IS NOT NULL), 0) AS BIGINT) AS present,
       count(text) AS distinct_values,
       coalesce(max(frequency) FILTER (text IS NOT NULL), 0) AS top_count
FROM (SELECT column_name, type_name, text, count(*) AS frequency FROM cells GROUP BY ALL)
GROUP BY 1, 2
