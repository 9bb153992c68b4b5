-- lenient_verdicts: the rows of a relation `judged` with their corrected id and lenient errors.
bare_ids AS (
    SELECT *, regexp_replace(
        replace(regexp_replace($tidy(cedula), '\.0$', ''), 'O', '0'), '[^0-9]', '', 'g') AS bare
    FROM judged
),
lenient_verdicts AS (
    SELECT *,
        CASE WHEN length(bare) = 9 AND bare[1] <> '0' THEN '0' || bare ELSE nullif(bare, '') END
            AS digits,
        digits IS NULL OR length(digits) > 10 OR (length(digits) = 10
            AND (digits[1:2] BETWEEN '01' AND '30' OR digits[1:2] >= '90')) AS is_accepted,
        CASE WHEN is_accepted THEN digits[1:10] ELSE $tidy(cedula) END AS cedula_corregida,
        [code FOR code IN [
            CASE WHEN NOT is_accepted THEN 'CEDULA' END,
            CASE WHEN hectarias_beneficiadas > 1.5 * hectarias_totales THEN 'HECTAREAS' END,
            CASE WHEN $tidy(cedula) IS NOT NULL AND $tidy(nombres_apellidos) IS NULL
                THEN 'SIN_NOMBRE' END
        ] IF code IS NOT NULL] AS errors
    FROM bare_ids
)
