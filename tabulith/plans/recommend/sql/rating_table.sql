SELECT *, avg(rating) OVER (PARTITION BY title) AS title_mean, coalesce(rating, title_mean) AS filled_rating
FROM (
    SELECT user_id, title, avg(rating) FILTER (rating BETWEEN 0 AND 5) AS rating
    FROM ratings
    WHERE title IS NOT NULL
    GROUP BY user_id, title
)
