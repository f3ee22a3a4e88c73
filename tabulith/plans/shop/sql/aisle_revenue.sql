SELECT aisle,
       count(DISTINCT date_trunc('minute', ts)) AS occupied_minutes,
       count(DISTINCT date_trunc('minute', ts)) * rate AS revenue
FROM shop_events
JOIN (VALUES ('dairy', 5), ('fruit', 4), ('spices', 3), ('drinks', 6)) AS rates(aisle, rate) USING (aisle)
WHERE ts IS NOT NULL
GROUP BY aisle, rate
