SELECT *,
       list_filter(terms, lambda term: regexp_matches(
           translate(full_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '(^|\W)' || term || '($|\W)'))[1] AS hashtag,
       list_position(terms, hashtag) AS term_no
FROM (
    SELECT *, ['#globalwarming', '#climatechange', '#climatechangeisreal', '#climateaction',
               '#climatechangehoax', '#climatedeniers', '#climatechangeisfalse', '#globalwarminghoax',
               '#climatechangenotreal', 'climate change', 'global warming'] AS terms
    FROM ${flat_posts}
)
WHERE lang = 'en' AND hashtag IS NOT NULL
