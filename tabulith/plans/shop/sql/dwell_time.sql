SELECT visit_date, customer_no,
       coalesce(sum(minutes) FILTER (aisle = 'checkout'), 0) AS checkout,
       coalesce(sum(minutes) FILTER (aisle = 'dairy'), 0) AS dairy,
       coalesce(sum(minutes) FILTER (aisle = 'drinks'), 0) AS drinks,
       coalesce(sum(minutes) FILTER (aisle = 'fruit'), 0) AS fruit,
       coalesce(sum(minutes) FILTER (aisle = 'spices'), 0) AS spices,
       coalesce(sum(minutes) FILTER (aisle NOT IN ('checkout', 'dairy', 'drinks', 'fruit', 'spices')), 0)
           AS elsewhere
FROM (SELECT *, (epoch_us(next_ts) - epoch_us(ts)) / 60e6 AS minutes FROM ${visit_steps})
GROUP BY visit_date, customer_no
