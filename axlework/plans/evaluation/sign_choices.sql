SELECT
    model,
    item_id,
    actual,
    list_max(class_scores) AS confidence,
    (list_position(class_scores, list_max(class_scores)) - 1)::INT AS predicted_class,
    CASE WHEN actual IN (SELECT range FROM range(43)) THEN actual::INT END AS actual_class
FROM model_outputs
WHERE task = 'sign' AND len(class_scores) = 43 AND list_count(class_scores) = 43
