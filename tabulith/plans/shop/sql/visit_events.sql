SELECT CAST(ts AS DATE) AS visit_date, customer_no, ts, aisle
FROM shop_events
WHERE ts IS NOT NULL AND customer_no IS NOT NULL AND aisle IS NOT NULL
