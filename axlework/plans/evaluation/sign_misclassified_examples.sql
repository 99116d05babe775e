WITH names AS ${sign_class_names}
SELECT
    model,
    row_number() OVER (PARTITION BY model ORDER BY item_id)::INT AS example_no,
    item_id,
    path,
    actual_class,
    predicted_class,
    a.class_name AS actual_name,
    p.class_name AS predicted_name,
    confidence
FROM ${sign_choices}
LEFT JOIN sign_files ON file_id = item_id
LEFT JOIN names a ON a.class_id = actual_class
LEFT JOIN names p ON p.class_id = predicted_class
WHERE actual_class != predicted_class
QUALIFY example_no <= 12
