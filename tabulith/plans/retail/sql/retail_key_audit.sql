SELECT check_name, key_text, count(*) AS row_count
FROM (
    SELECT 'repeated_line' AS check_name, l_orderkey || '/' || l_linenumber AS key_text
    FROM lineitem WHERE l_linenumber IS NOT NULL
    UNION ALL
    SELECT 'null_line', CAST(l_orderkey AS VARCHAR) FROM lineitem WHERE l_linenumber IS NULL
    UNION ALL
    SELECT 'order_customer', CAST(o_custkey AS VARCHAR) FROM orders ANTI JOIN customer ON o_custkey = c_custkey
    UNION ALL
    SELECT 'line_order', CAST(l_orderkey AS VARCHAR) FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey
    UNION ALL
    SELECT 'line_part', CAST(l_partkey AS VARCHAR) FROM lineitem ANTI JOIN part ON l_partkey = p_partkey
    UNION ALL
    SELECT 'line_supplier', CAST(l_suppkey AS VARCHAR) FROM lineitem ANTI JOIN supplier ON l_suppkey = s_suppkey
)
WHERE key_text IS NOT NULL
GROUP BY check_name, key_text
HAVING check_name <> 'repeated_line' OR count(*) > 1
