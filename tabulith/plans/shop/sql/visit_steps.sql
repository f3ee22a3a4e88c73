SELECT *, lead(ts) OVER visit AS next_ts, lead(aisle) OVER visit AS next_aisle
FROM (SELECT DISTINCT * FROM ${visit_events})
WINDOW visit AS (PARTITION BY visit_date, customer_no ORDER BY ts, aisle)
