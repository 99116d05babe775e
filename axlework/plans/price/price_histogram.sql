WITH prices AS ${usable_prices},
bins AS (
    SELECT scale, i::INT AS bin, lo + i * (hi - lo) / 60 AS low, lo + (i + 1) * (hi - lo) / 60 AS high
    FROM
        (
            SELECT scale, if(min(v) = max(v), 0.5, 0) AS pad, min(v) - pad AS lo, max(v) + pad AS hi
            FROM prices
            GROUP BY scale
        ),
        range(60) AS numbers(i)
)
SELECT scale, bin, low, high, count(*) FILTER (v >= low AND (v < high OR bin = 59)) AS n
FROM bins
JOIN prices USING (scale)
GROUP BY ALL
