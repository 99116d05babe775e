SELECT *
FROM model_outputs
WHERE task IN ('failure', 'sentiment') AND actual IN (0, 1) AND score IS NOT NULL
