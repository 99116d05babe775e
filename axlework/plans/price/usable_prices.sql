SELECT scale, v
FROM (
    SELECT selling_price::DOUBLE AS price, ln(1 + selling_price) AS log
    FROM ${listing_features}
    WHERE selling_price > 0
)
UNPIVOT (v FOR scale IN (price, log))
