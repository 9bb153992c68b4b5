WITH cleaned AS (
    SELECT id, $tidy(numero_acta) AS numero_acta, $tidy(documento) AS documento,
        $tidy(proceso) AS proceso, $tidy(organizacion) AS organizacion,
        $tidy(nombres_apellidos) AS nombres_apellidos, $tidy(cedula) AS cedula,
        $tidy(telefono) AS telefono, $tidy(genero) AS genero, $tidy(canton) AS canton,
        $tidy(parroquia) AS parroquia, $tidy(localidad) AS localidad,
        $tidy(responsable_agencia) AS responsable_agencia,
        $tidy(cedula_jefe_sucursal) AS cedula_jefe_sucursal, $tidy(sucursal) AS sucursal,
        coalesce($tidy(observacion), 'SIN OBSERVACION') AS observacion,
        $tidy(actualizacion) AS actualizacion, $tidy(rubro) AS rubro, cultivo AS tipo_cultivo,
        CASE WHEN edad BETWEEN 18 AND 100 THEN edad END AS edad,
        CASE WHEN quintil BETWEEN 1 AND 5 THEN quintil END AS quintil,
        CASE WHEN anio BETWEEN 2000 AND 2030 THEN anio END AS anio,
        CASE WHEN hectarias_totales >= 0 THEN hectarias_totales END AS hectarias_totales,
        greatest(hectarias_beneficiadas, 0)::DECIMAL(10, 2) AS hectarias_beneficiadas,
        CASE WHEN precio_unitario >= 0 THEN precio_unitario END AS precio_unitario,
        greatest(inversion, 0)::DECIMAL(12, 2) AS inversion,
        CASE WHEN score_quintil >= 0 THEN score_quintil END AS score_quintil,
        CASE WHEN fecha_retiro BETWEEN '2000-01-01' AND '2026-08-31' THEN fecha_retiro END
            AS fecha_retiro
    FROM stg_semilla
)
SELECT *, (numero_acta || nombres_apellidos || canton) IS NOT NULL AS tiene_campos_requeridos,
    numero_acta IS NOT NULL AND id > min(id) OVER (PARTITION BY numero_acta) AS es_duplicado
FROM cleaned
