WITH cells AS (
    SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY user_id)) AS norm FROM ${rating_cells} QUALIFY norm > 0
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_titles,
       round_even(round(sum(a.rating * b.rating) / (a.norm * b.norm) * 1e9) / 1e7, 0) / 100 AS similarity
FROM cells AS a JOIN cells AS b ON a.title = b.title AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.norm, b.norm
HAVING similarity > 0
