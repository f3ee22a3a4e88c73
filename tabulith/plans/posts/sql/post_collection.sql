SELECT clean_text, hashtag, post_id, created_at, username, userlocation, followers
FROM ${matching_posts}
QUALIFY 1 = row_number() OVER (
    PARTITION BY clean_text
    ORDER BY term_no, post_id DESC, collected_on, created_at,
             username NULLS LAST, userlocation NULLS LAST, followers NULLS LAST)
