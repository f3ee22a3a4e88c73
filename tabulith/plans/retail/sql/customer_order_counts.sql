SELECT c_custkey, c_name,
       count(DISTINCT o_orderkey) AS order_count,
       max(o_totalprice) FILTER (isfinite(o_totalprice)) AS largest_order,
       row_number() OVER (ORDER BY count(DISTINCT o_orderkey) DESC, c_custkey) = 1 AS is_top
FROM customer JOIN orders ON c_custkey = o_custkey
GROUP BY c_custkey, c_name
