SELECT column_name, category,
       count(*) AS passenger_count,
       count(*) FILTER (survived = 1) AS survivors,
       count(*) FILTER (survived = 0) AS perished,
       survivors / nullif(survivors + perished, 0) AS survival_rate,
       1 = row_number() OVER (
           PARTITION BY column_name
           ORDER BY count(*) DESC,
                    CASE WHEN column_name NOT IN ('sex', 'embarked') THEN CAST(category AS INT) END,
                    category) AS is_mode
FROM (SELECT survived, CAST(COLUMNS('^(pclass|sex|sibsp|parch|embarked)$') AS VARCHAR) FROM passengers)
UNPIVOT (category FOR column_name IN (pclass, sex, sibsp, parch, embarked))
GROUP BY column_name, category
