SELECT review_id, sentiment, len(regexp_extract_all(text, '[^\t-\r\x85\pZ]+'))::INT AS words
FROM ${review_corpus_cleaning}
