SELECT CAST(row_number() OVER (ORDER BY max(p_retailprice) DESC, p_type NULLS LAST) AS INT) AS place,
       p_type,
       max(p_retailprice) AS max_price,
       (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS mean_price,
       count(p_name) AS named_products
FROM (
    SELECT *, CAST(CAST(CAST(p_retailprice AS VARCHAR) AS DECIMAL(25, 2)) * 100 AS HUGEINT) AS cents
    FROM part WHERE isfinite(p_retailprice) AND p_retailprice > 10
)
GROUP BY p_type
HAVING count(p_name) >= 8
QUALIFY place BETWEEN 2 AND 4
