SELECT aisle AS src,
       coalesce(next_aisle, 'checkout') AS dst,
       count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY aisle) AS probability
FROM ${visit_steps}
GROUP BY 1, 2
