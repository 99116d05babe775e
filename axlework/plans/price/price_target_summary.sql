SELECT
    scale,
    (SELECT count(*) FROM car_listings) AS rows_raw,
    (SELECT count(*) FROM ${distinct_listings}) - count(*) AS rows_dropped,
    count(*) AS n,
    min(v) AS min_value,
    median(v) AS median,
    avg(v) AS mean,
    max(v) AS max_value,
    CASE WHEN count(*) < 3 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE skewness(v) END AS skewness
FROM ${usable_prices}
GROUP BY scale
