SELECT post_id, created_at, username, userlocation, followers, clean_text FROM ${flat_posts}
