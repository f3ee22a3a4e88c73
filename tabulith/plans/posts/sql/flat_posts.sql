SELECT *,
       author.screen_name AS username,
       author.user_location AS userlocation,
       author.followers_count AS followers,
       full_text.regexp_replace('@[A-Za-z0-9]+', '', 'g')
                .replace('#', '')
                .regexp_replace('\bRT[\x09-\x0d ]+', '', 'g')
                .regexp_replace('https?://[^\x09-\x0d ]+', '', 'g')
                .regexp_replace('[^A-Za-z0-9 \t]', ' ', 'g') AS clean_text
FROM posts
