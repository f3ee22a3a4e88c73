WITH priced AS (SELECT * FROM part WHERE isfinite(p_retailprice))
SELECT view_name, p_partkey, p_name, p_retailprice
FROM (
    SELECT 'cheap' AS view_name, * FROM priced WHERE p_retailprice < 920
    UNION ALL SELECT 'mid_range', * FROM priced WHERE p_retailprice > 915 AND p_retailprice < 925
    UNION ALL SELECT 'above_average', * FROM priced
              WHERE p_retailprice - (SELECT avg(p_retailprice) FROM priced) > 1e-9
    UNION ALL (SELECT 'top_ten', * FROM priced ORDER BY p_retailprice DESC, p_partkey LIMIT 10)
    UNION ALL SELECT 'discontinued', * FROM part WHERE p_type IN ('PROMO', 'ECONOMY')
    UNION ALL SELECT 'current', * FROM part WHERE p_type NOT IN ('PROMO', 'ECONOMY')
)
