SELECT sha256(clean_text) AS text_key, CAST(created_at AS DATE) AS posted_on, * FROM ${post_collection}
