WITH cells AS ${listing_categories},
known AS (
    SELECT
        feature,
        value,
        count(*) AS n,
        (row_number() OVER (ORDER BY feature_no, value) - 1)::INT AS position
    FROM cells
    WHERE priced AND value IS NOT NULL
    GROUP BY feature, feature_no, value
),
modes AS (
    SELECT feature, first(value ORDER BY n DESC, value) AS most_frequent
    FROM known
    GROUP BY feature
)
SELECT
    listing_id,
    coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), []) AS positions,
    (SELECT count(*)::INT FROM known) AS width,
    (5 - count(position))::INT AS n_unseen
FROM (
    SELECT listing_id, feature, coalesce(value, most_frequent) AS value
    FROM cells
    LEFT JOIN modes USING (feature)
)
LEFT JOIN known USING (feature, value)
GROUP BY listing_id
