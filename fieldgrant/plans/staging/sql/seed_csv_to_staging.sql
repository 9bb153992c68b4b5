WITH $seed_export
SELECT judged.*, typed.* EXCLUDE (id)
FROM export_verdicts judged
LEFT JOIN typed ON typed.id = judged.id AND reject_reason IS NULL
