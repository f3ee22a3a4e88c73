SELECT embarked, pclass, sex, count(*) AS passenger_count,
       count(*) FILTER (survived = 1) AS survivors,
       count(*) FILTER (survived = 0) AS perished
FROM passengers
WHERE survived IN (0, 1)
GROUP BY embarked, pclass, sex
