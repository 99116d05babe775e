SELECT
    (row_number() OVER (ORDER BY count(*) DESC, min([review_id, place])) + 1)::INT AS token_id,
    word,
    count(*) AS n
FROM (
    SELECT review_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM ${review_words}
    WHERE split = 'train'
)
GROUP BY word
QUALIFY token_id < 12000
