WITH lines AS (
    SELECT
        image_id,
        regexp_extract_all(
            content,
            'Bounding box for object \d{1,9} "[A-Za-z]+" \(Xmin, Ymin\) - \(Xmax, Ymax\) : '
                || '\(\d{1,9}, \d{1,9}\) - \(\d{1,9}, \d{1,9}\)'
        ) AS found,
        unnest(found) AS line,
        generate_subscripts(found, 1) AS line_no
    FROM ${annotated_images}
),
boxes AS (
    SELECT
        image_id,
        line_no,
        split_part(line, '"', 2) AS label,
        regexp_extract_all(line, '\d+')::INT[] AS v,
        v[2] AS x,
        v[3] AS y,
        v[4] - v[2] AS w,
        v[5] - v[3] AS h
    FROM lines
)
SELECT
    image_id,
    (row_number() OVER (image ORDER BY line_no) - 1)::INT AS box_idx,
    label,
    x,
    y,
    w,
    h,
    (count(*) FILTER (label = 'PASperson') OVER image)::INT AS n_persons
FROM boxes
WHERE w > 0 AND h > 0
WINDOW image AS (PARTITION BY image_id)
