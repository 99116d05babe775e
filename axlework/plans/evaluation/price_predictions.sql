SELECT *
FROM model_outputs
WHERE task = 'price' AND actual IS NOT NULL AND score IS NOT NULL
