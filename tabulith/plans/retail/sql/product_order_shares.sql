WITH counted AS (
    SELECT p_name, count(l_partkey) AS line_count, (SELECT nullif(count(*), 0) FROM lineitem) AS all_lines
    FROM part LEFT JOIN lineitem ON p_partkey = l_partkey
    GROUP BY p_name
)
SELECT p_name, line_count,
       CAST((20000 * line_count + all_lines) // (2 * all_lines) / 100 AS DECIMAL(5, 2)) AS percentage,
       CAST((20000 * sum(line_count) OVER () + all_lines) // (2 * all_lines) / 100 AS DECIMAL(5, 2))
           AS total_percentage
FROM counted
