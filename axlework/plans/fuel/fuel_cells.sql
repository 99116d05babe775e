SELECT line_id, target, column_name, value
FROM (SELECT *, mpg AS target FROM ${fuel_file_ingest})
UNPIVOT INCLUDE NULLS (
    value
    FOR column_name IN (mpg, cylinders, displacement, horsepower, weight, acceleration, model_year, origin)
)
