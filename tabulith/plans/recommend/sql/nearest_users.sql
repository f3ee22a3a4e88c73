SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, neighbour_id) AS INT) AS place,
       neighbour_id, similarity
FROM (
    SELECT unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS neighbour_id, similarity
    FROM ${user_similarity}
)
QUALIFY place <= 5
