SELECT review_id, split, sentiment, regexp_extract_all(clean_text, '([^ [:punct:]]|'')+') AS words
FROM ${review_text_normalization}
JOIN ${review_three_way_split} USING (review_id)
