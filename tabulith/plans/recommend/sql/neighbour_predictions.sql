WITH rated AS ${rating_cells}
SELECT near.user_id, theirs.title,
       sum(theirs.rating * similarity) / sum(similarity) AS predicted,
       CAST(count(*) AS INT) AS neighbours
FROM ${nearest_users} AS near
JOIN rated AS theirs ON theirs.user_id = near.neighbour_id
ANTI JOIN rated AS own ON own.user_id = near.user_id AND own.title = theirs.title
GROUP BY near.user_id, theirs.title
