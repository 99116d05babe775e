WITH lines AS (
    SELECT
        line_id,
        trim(raw_line, E' \t') AS line,
        [
            CASE
                WHEN regexp_full_match(field, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN field::DOUBLE
            END FOR field IN regexp_extract_all(line, '[^ \t]+')
        ] AS numbers
    FROM fuel_lines
)
SELECT
    line_id,
    numbers[1] AS mpg,
    numbers[2] AS cylinders,
    numbers[3] AS displacement,
    numbers[4] AS horsepower,
    numbers[5] AS weight,
    numbers[6] AS acceleration,
    numbers[7] AS model_year,
    numbers[8] AS origin,
    CASE WHEN len(numbers) > 8 THEN trim(regexp_replace(line, '^([^ \t]+[ \t]+){8}', ''), '"') END AS car_name
FROM lines
WHERE line != ''
