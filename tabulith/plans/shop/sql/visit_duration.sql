SELECT visit_date, customer_no,
       min(ts) AS entered_at,
       max(ts) AS left_at,
       (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS duration_seconds,
       first(aisle ORDER BY ts, aisle) AS entry_aisle
FROM ${visit_events}
GROUP BY visit_date, customer_no
