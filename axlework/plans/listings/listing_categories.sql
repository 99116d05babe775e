SELECT
    listing_id,
    selling_price IS NOT NULL AS priced,
    feature,
    value,
    list_position(['fuel', 'seller_type', 'transmission', 'owner', 'brand'], feature) AS feature_no
FROM ${listing_features}
UNPIVOT INCLUDE NULLS (value FOR feature IN (fuel, seller_type, transmission, owner, brand))
