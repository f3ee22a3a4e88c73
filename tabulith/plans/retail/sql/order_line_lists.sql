SELECT l_orderkey,
       coalesce(list(l_suppkey ORDER BY l_linenumber NULLS LAST, l_suppkey) FILTER (is_first), []) AS suppliers,
       list_filter(suppliers, lambda supplier: supplier % 2 = 0) AS even_suppliers,
       coalesce(product(1 - l_discount) FILTER (isfinite(l_discount)), 1) AS discount_factor
FROM (
    SELECT *, l_suppkey IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY l_orderkey, l_suppkey ORDER BY l_linenumber NULLS LAST) AS is_first
    FROM lineitem
)
GROUP BY l_orderkey
