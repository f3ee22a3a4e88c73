SELECT *
FROM (
    SELECT station_id, CAST(hour(ts) AS INT) AS hour_of_day, lower(strftime(ts, '%a')) AS day_name, rental_count
    FROM rentals
    WHERE ts IS NOT NULL AND rental_count IS NOT NULL
)
PIVOT (avg(rental_count) FOR day_name IN ('mon', 'tue', 'wed', 'thu', 'fri', 'sat', 'sun'))
