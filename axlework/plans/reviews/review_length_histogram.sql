WITH lengths AS (SELECT least(words, 400)::DOUBLE AS v FROM ${review_lengths}),
extent AS (
    SELECT if(min(v) = max(v), 0.5, 0) AS pad, min(v) - pad AS lo, max(v) + pad AS hi
    FROM lengths
)
SELECT
    i::INT AS bin,
    lo + i * (hi - lo) / 40 AS low,
    lo + (i + 1) * (hi - lo) / 40 AS high,
    count(*) FILTER (40 * (v - lo) >= i * (hi - lo) AND (40 * (v - lo) < (i + 1) * (hi - lo) OR i = 39)) AS n
FROM lengths, extent, range(40) AS bins(i)
GROUP BY ALL
