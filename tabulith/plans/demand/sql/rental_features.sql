SELECT *,
       CAST(season_name IS NOT DISTINCT FROM 'Spring' AS INT) AS spring,
       CAST(season_name IS NOT DISTINCT FROM 'Summer' AS INT) AS summer,
       CAST(season_name IS NOT DISTINCT FROM 'Winter' AS INT) AS winter,
       CAST(weather_name IS NOT DISTINCT FROM 'Misty' AS INT) AS misty,
       CAST(weather_name IS NOT DISTINCT FROM 'Rainy' AS INT) AS rainy,
       CAST(weather_name IS NOT DISTINCT FROM 'Stormy' AS INT) AS stormy,
       list_count([holiday, workingday, temp_c, humidity, windspeed, year_no]) = 6 AS usable
FROM (
    SELECT station_id, ts, rental_count, holiday, workingday,
           CASE WHEN isfinite(temp_c) THEN temp_c END AS temp_c,
           CASE WHEN isfinite(humidity) THEN humidity END AS humidity,
           CASE WHEN isfinite(windspeed) THEN windspeed END AS windspeed,
           CAST(hour(ts) AS INT) AS hour_of_day,
           CAST(day(ts) AS INT) AS day_of_month,
           CAST(isodow(ts) - 1 AS INT) AS dow,
           CAST(week(ts) AS INT) AS iso_week,
           CAST(month(ts) AS INT) AS month_no,
           CAST(year(ts) AS INT) AS year_no,
           CAST(isodow(ts) > 5 AS INT) AS weekend,
           CASE season WHEN 1 THEN 'Winter' WHEN 2 THEN 'Spring' WHEN 3 THEN 'Summer' WHEN 4 THEN 'Autumn'
                       ELSE CAST(season AS VARCHAR) END AS season_name,
           CASE weather WHEN 1 THEN 'Fair' WHEN 2 THEN 'Misty' WHEN 3 THEN 'Rainy' WHEN 4 THEN 'Stormy'
                        ELSE CAST(weather AS VARCHAR) END AS weather_name
    FROM rentals
)
