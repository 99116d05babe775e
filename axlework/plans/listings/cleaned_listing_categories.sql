WITH cells AS ${listing_categories},
modes AS (
    SELECT feature, first(value ORDER BY n DESC, value) AS most_frequent
    FROM (
        SELECT feature, value, count(value) AS n
        FROM cells
        GROUP BY ALL
    )
    GROUP BY feature
)
SELECT listing_id, feature, feature_no, value AS given, coalesce(value, most_frequent) AS value
FROM cells
JOIN modes USING (feature)
