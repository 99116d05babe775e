WITH label_files AS (
    SELECT
        split_part(path, '/', 2) AS batch,
        string_split_regex(decode(content), '\r?\n') AS lines,
        string_split(lines[1], ';') AS header
    FROM sign_files
    WHERE regexp_full_match(path, 'test/[^/]+/labels\.csv')
),
labels AS (
    SELECT
        'test/' || batch || '/' || string_split(line, ';')[list_position(header, 'Filename')] AS path,
        string_split(line, ';')[list_position(header, 'ClassId')] AS label
    FROM (
        SELECT batch, header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM label_files
    )
    WHERE line_no > 1
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY line_no) = 1
),
pictures AS (
    SELECT
        file_id,
        path,
        split_part(path, '/', 1) AS subset,
        if(subset = 'train', split_part(path, '/', 2), label) AS given
    FROM sign_files
    LEFT JOIN labels USING (path)
    WHERE regexp_full_match(path, '(train|test)/[^/]+/[^/]+\.ppm')
)
SELECT file_id, path, subset, try_cast(given AS INT) AS class_id
FROM pictures
WHERE regexp_full_match(given, '[0-9]+') AND class_id <= 42
