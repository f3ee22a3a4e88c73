SELECT CASE grouping(aisle, weekday_name, hour_of_day)
           WHEN 0 THEN 'aisle_weekday_hour' WHEN 1 THEN 'aisle_weekday'
           WHEN 3 THEN 'aisle' ELSE 'weekday_hour' END AS breakdown,
       aisle, weekday_name, hour_of_day,
       count(*) AS event_rows,
       count(DISTINCT (visit_date, customer_no)) AS visits
FROM (SELECT *, dayname(ts) AS weekday_name, CAST(hour(ts) AS INT) AS hour_of_day FROM ${visit_events})
GROUP BY GROUPING SETS (
    (aisle), (aisle, weekday_name), (aisle, weekday_name, hour_of_day), (weekday_name, hour_of_day))
