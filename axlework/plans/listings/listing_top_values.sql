SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS rank,
    value,
    count(*) AS n
FROM ${raw_listing_cells}
WHERE value IS NOT NULL AND column_name NOT IN ('year', 'selling_price', 'km_driven', 'seats')
GROUP BY column_name, value
QUALIFY rank <= 8
