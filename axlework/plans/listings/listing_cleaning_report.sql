WITH kept AS ${distinct_listings},
numbers AS ${cleaned_listing_numbers}
SELECT 'rows_loaded' AS measure, '*' AS column_name, count(*) AS n
FROM car_listings
UNION ALL
SELECT
    'raw_duplicates',
    '*',
    count(*) - (
        SELECT count(*)
        FROM (SELECT DISTINCT * EXCLUDE (listing_id) FROM car_listings)
    )
FROM car_listings
UNION ALL
SELECT 'duplicates_removed', '*', count(*) - (SELECT count(*) FROM kept)
FROM car_listings
UNION ALL
SELECT 'rows_final', '*', count(*)
FROM kept
UNION ALL
SELECT 'impossible', 'km_driven', count(*)
FROM kept
WHERE km_driven < 100
UNION ALL
SELECT 'impossible', 'mileage_kmpl', count(*)
FROM kept
WHERE mileage_kmpl = 0
UNION ALL
SELECT 'impossible', 'max_power_bhp', count(*)
FROM kept
WHERE max_power_bhp = 0
UNION ALL
SELECT 'filled', feature, count(value) - count(given)
FROM numbers
WHERE feature != 'selling_price'
GROUP BY feature
UNION ALL
SELECT 'filled', feature, count(value) - count(given)
FROM ${cleaned_listing_categories}
GROUP BY feature
UNION ALL
SELECT 'capped', feature, count(*) FILTER (abs(value - filled) > 1e-9)
FROM numbers
WHERE skewed
GROUP BY feature
