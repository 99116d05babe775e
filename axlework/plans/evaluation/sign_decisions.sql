SELECT
    model,
    item_id,
    predicted_class AS class_id,
    class_name,
    confidence,
    actual = predicted_class AS correct
FROM ${sign_choices}
LEFT JOIN ${sign_class_names} names ON names.class_id = predicted_class
