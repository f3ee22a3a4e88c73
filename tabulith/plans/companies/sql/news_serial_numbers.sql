SELECT article_id, serial_no, serial_no % 2 = 1 AS every_second, serial_no <= 5 AS in_head,
       serial_no > count(*) OVER () - 5 AS in_tail
FROM (SELECT article_id, row_number() OVER (ORDER BY org_name NULLS LAST, article_id) AS serial_no FROM news_articles)
