SELECT min(line_id) AS line_id, * EXCLUDE (line_id)
FROM ${parsed_fuel_lines}
WHERE mpg BETWEEN 0 AND 100 AND cylinders BETWEEN 1 AND 16
GROUP BY ALL
