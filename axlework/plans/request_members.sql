-- One row per request and member of its JSON object, the last of repeated members; a request without any gets one row.
WITH requests AS (
    SELECT DISTINCT
        *,
        coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS readable
    FROM scoring_requests
),
members AS (
    SELECT
        request_id,
        entry.key AS member,
        entry.type = 'NULL' AS is_null,
        CASE WHEN entry.type = 'VARCHAR' THEN entry.value ->> '$' END AS text,
        CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN entry.value::DOUBLE END AS number
    FROM requests, json_each(if(readable, payload, '{}')) AS entry
    QUALIFY row_number() OVER (PARTITION BY request_id, entry.key ORDER BY entry.id DESC) = 1
)
SELECT
    request_id,
    received_at,
    kind,
    readable,
    member,
    is_null,
    text,
    number,
    CASE
        WHEN regexp_full_match(text, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN text::DOUBLE
        ELSE number
    END AS decimal_value
FROM requests
LEFT JOIN members USING (request_id)
