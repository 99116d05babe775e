WITH plain AS (
    SELECT
        review_id,
        regexp_replace(
            regexp_replace(text, '(https?://|www\.)[^\t-\r\x85\pZ]+', ' ', 'g'), '<[^>]+>', ' ', 'g'
        ) AS text
    FROM ${review_corpus_cleaning}
)
SELECT review_id, coalesce(array_to_string(pieces, ' '), '') AS clean_text, len(pieces)::INT AS n_words
FROM (
    SELECT review_id, regexp_extract_all(lower(text), '[^\t-\r\x85\pZ]+') AS pieces
    FROM plain
)
