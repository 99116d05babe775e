WITH judged AS (
    SELECT
        received_at::DATE AS day,
        if(accepted, ['accepted'], errors) AS verdicts,
        count(*) OVER (PARTITION BY day) AS total
    FROM ${fleet_request_validation}
    JOIN (
        SELECT DISTINCT request_id, received_at
        FROM scoring_requests
    ) USING (request_id)
)
SELECT day, verdict, count(*) AS n, count(*) / max(total) AS share
FROM (SELECT day, total, unnest(verdicts) AS verdict FROM judged)
GROUP BY day, verdict
