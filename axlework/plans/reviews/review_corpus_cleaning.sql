SELECT review_id, trim(title || ' . ' || body, ' .') AS text, overall, (overall >= 4)::INT AS sentiment
FROM ${stripped_reviews}
WHERE body != '' AND overall != 3
QUALIFY row_number() OVER (PARTITION BY text ORDER BY review_id) = 1
