SELECT first_listing_id, train_rows, test_rows
FROM (
    SELECT
        * EXCLUDE (listing_id),
        min(listing_id) AS first_listing_id,
        count(*) FILTER (md5(listing_id || '|42') >= '4') AS train_rows,
        count(*) FILTER (md5(listing_id || '|42') < '4') AS test_rows
    FROM car_listings
    GROUP BY ALL
)
WHERE train_rows > 0 AND test_rows > 0
