SELECT l_orderkey, l_linenumber,
       CAST(year(o_orderdate) - year(l_shipdate) AS INT) AS year_gap,
       CAST(CAST(o_orderdate AS DATE) - CAST(l_shipdate AS DATE) AS INT) AS day_gap
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE l_shipdate < o_orderdate AND l_returnflag <> 'R'
