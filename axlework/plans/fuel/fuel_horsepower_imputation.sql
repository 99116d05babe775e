WITH cars AS ${fuel_file_ingest},
medians AS (
    SELECT cylinders, median(horsepower) AS of_group
    FROM cars
    GROUP BY cylinders
)
SELECT
    line_id,
    cylinders,
    coalesce(line.horsepower, of_group, (SELECT median(horsepower) FROM cars)) AS horsepower,
    CASE
        WHEN line.horsepower IS NOT NULL THEN 'given'
        WHEN of_group IS NOT NULL THEN 'group'
        ELSE 'overall'
    END AS source
FROM ${parsed_fuel_lines} line
LEFT JOIN medians USING (cylinders)
