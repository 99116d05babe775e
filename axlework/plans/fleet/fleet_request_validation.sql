WITH members AS (SELECT * FROM ${request_members} WHERE kind = 'fleet_price'),
fields(place, member, whole, zero_allowed, highest) AS (
    VALUES
        (1, 'vehicle_age', true, true, 80),
        (2, 'km_driven', true, true, 2000000),
        (3, 'mileage_kmpl', false, false, 100),
        (4, 'engine_cc', true, false, 10000),
        (5, 'max_power_bhp', false, false, 2000)
),
checked AS (
    SELECT
        request_id,
        request.readable,
        place,
        decimal_value AS v,
        member || CASE
            WHEN is_null IS NOT false THEN ':missing'
            WHEN v IS NULL OR (whole AND v != floor(v)) THEN ':type'
            WHEN v < 0 OR v > highest OR (v = 0 AND NOT zero_allowed) THEN ':range'
        END AS fault
    FROM (
        SELECT DISTINCT request_id, readable, fields.*
        FROM members, fields
    ) request
    LEFT JOIN members USING (request_id, member)
),
judged AS (
    SELECT
        request_id,
        count(fault) = 0 AS accepted,
        CASE WHEN accepted THEN list(v ORDER BY place) END AS v_list,
        if(
            readable,
            coalesce(list(fault ORDER BY place) FILTER (fault IS NOT NULL), []),
            ['payload:malformed']
        ) AS errors
    FROM checked
    GROUP BY request_id, readable
)
SELECT
    request_id,
    accepted,
    errors,
    v_list[1]::INT AS vehicle_age,
    v_list[2]::BIGINT AS km_driven,
    v_list[3] AS mileage_kmpl,
    v_list[4]::INT AS engine_cc,
    v_list[5] AS max_power_bhp
FROM judged
