-- Without predicted_crop.
SELECT id, CASE WHEN label IS NULL THEN 'unlabelled' ELSE 'holdout' END AS role, label AS actual_crop
FROM (SELECT id, nullif(tipo_cultivo, 'NO_ESPECIFICADO') AS label FROM beneficio)
WHERE label IS NULL OR id % 5 = 0
