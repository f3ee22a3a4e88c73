WITH labelled AS (SELECT * FROM passengers WHERE survived IN (0, 1)),
filled AS (
    SELECT *,
           trunc(CASE WHEN isfinite(age) THEN age
                      ELSE (SELECT coalesce(avg(age), 0) FROM labelled WHERE isfinite(age)) END) AS whole_age,
           trunc(CASE WHEN isfinite(fare) THEN fare
                      ELSE (SELECT coalesce(avg(fare), 0) FROM labelled WHERE isfinite(fare)) END) AS whole_fare,
           coalesce(embarked, (SELECT embarked FROM labelled WHERE embarked IS NOT NULL
                               GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS port
    FROM passengers
)
SELECT passenger_id, survived, pclass,
       CAST(len([edge FOR edge IN [10, 20, 30, 40, 50, 60] IF whole_age > edge]) AS INT) AS age_bin,
       sibsp, parch,
       CAST(len([edge FOR edge IN [30, 70, 100] IF whole_fare > edge]) AS INT) AS fare_bin,
       CAST(sex IS NOT DISTINCT FROM 'male' AS INT) AS male,
       CAST(port IS NOT DISTINCT FROM 'Q' AS INT) AS embarked_q,
       CAST(port IS NOT DISTINCT FROM 'S' AS INT) AS embarked_s
FROM filled
