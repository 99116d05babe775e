WITH names AS ${sign_class_names}
SELECT
    model,
    row_number() OVER (PARTITION BY model ORDER BY n DESC, actual_class, predicted_class)::INT AS rank,
    actual_class,
    predicted_class,
    a.class_name AS actual_name,
    p.class_name AS predicted_name,
    n
FROM ${sign_confusion_matrix}
LEFT JOIN names a ON a.class_id = actual_class
LEFT JOIN names p ON p.class_id = predicted_class
WHERE actual_class != predicted_class AND n > 0
QUALIFY rank <= 8
