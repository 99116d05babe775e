SELECT
    review_id,
    overall,
    regexp_replace(coalesce(summary, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS title,
    regexp_replace(coalesce(review_text, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS body
FROM product_reviews
