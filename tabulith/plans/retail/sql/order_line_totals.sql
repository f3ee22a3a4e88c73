SELECT l_orderkey, l_linenumber, l_partkey, c_name, s_name,
       CASE WHEN isfinite(p_retailprice) AND isfinite(l_quantity) THEN p_retailprice * l_quantity END
           AS line_total
FROM lineitem
LEFT JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN part ON l_partkey = p_partkey
LEFT JOIN supplier ON l_suppkey = s_suppkey
ORDER BY line_total DESC NULLS FIRST
