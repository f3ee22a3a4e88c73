SELECT user_id, title, avg(rating) AS rating
FROM ratings
WHERE title IS NOT NULL AND isfinite(rating) AND rating BETWEEN 0 AND 5
GROUP BY user_id, title
