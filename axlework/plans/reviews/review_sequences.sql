WITH reviews AS ${review_words},
encoded AS (
    SELECT
        review_id,
        list(coalesce(token_id, 1) ORDER BY place) AS ids,
        count(*) - count(token_id) AS unknown_words
    FROM (
        SELECT review_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM reviews
    )
    LEFT JOIN ${review_vocabulary} USING (word)
    GROUP BY review_id
)
SELECT
    review_id,
    split,
    sentiment,
    len(words)::INT AS n_tokens,
    coalesce(unknown_words, 0)::INT AS n_unknown,
    [coalesce(ids[place], 0) FOR place IN range(-120, 0)] AS token_ids
FROM reviews
LEFT JOIN encoded USING (review_id)
