SELECT row_no, column_name, CASE WHEN isfinite(reading) THEN reading END AS reading
FROM (
    SELECT row_number() OVER () AS row_no,
           CAST(COLUMNS('^(temp_c|atemp_c|humidity|windspeed|casual|registered|rental_count)$') AS DOUBLE)
    FROM rentals
)
UNPIVOT INCLUDE NULLS (reading FOR column_name IN (
    temp_c, atemp_c, humidity, windspeed, casual, registered, rental_count))
