WITH counts AS (
    SELECT count(*) FILTER (edad NOT BETWEEN 18 AND 100) AS age_range,
        count(*) FILTER (quintil NOT BETWEEN 1 AND 5) AS quintile_range,
        count(*) FILTER (anio NOT BETWEEN 2000 AND 2030) AS year_range,
        count(*) FILTER (fecha_retiro NOT BETWEEN '2000-01-01' AND '2026-08-31') AS date_range,
        count(*) FILTER (least(hectarias_totales, hectarias_beneficiadas, precio_unitario,
            inversion, score_quintil) < 0) AS negative_number,
        count(*) FILTER ($tidy(numero_acta) IS NULL) AS missing_acta,
        count(*) FILTER ($tidy(nombres_apellidos) IS NULL) AS missing_name,
        count(*) FILTER ($tidy(canton) IS NULL) AS missing_canton,
        count($tidy(numero_acta)) FILTER (id > first_id) AS repeated_acta,
        count(*) FILTER (hectarias_beneficiadas > hectarias_totales) AS area_cap,
        coalesce(sum(greatest(hectarias_beneficiadas - hectarias_totales, 0)), 0) AS excess
    FROM (SELECT *, min(id) OVER (PARTITION BY $tidy(numero_acta)) AS first_id FROM stg_semilla)
)
SELECT rule, rows_affected, CASE WHEN rule = 'area_cap' THEN excess END AS hectares_cut
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (excess)) INTO NAME rule VALUE rows_affected)
