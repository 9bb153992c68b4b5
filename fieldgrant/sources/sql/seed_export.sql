-- seed_export: the older seed export's records as `typed` rows, and their `export_verdicts`.
$records,
filled AS (
    SELECT id, well_formed, map_from_entries(
        [e FOR e IN map_entries(cell) IF e.value NOT IN ('', 'nan', 'NaN', 'None')]) AS v
    FROM records
    WHERE feed = 'SEMILLAS_CSV'
),
typed AS (
    SELECT id, v['numero_acta'] AS numero_acta, v['documento'] AS documento,
        v['proceso'] AS proceso, v['organizacion'] AS organizacion,
        v['nombres_apellidos'] AS nombres_apellidos, v['cedula'] AS cedula,
        v['telefono'] AS telefono, v['genero'] AS genero, $int(v['edad']) AS edad,
        v['coordenada_x'] AS coordenada_x, v['coordenada_y'] AS coordenada_y,
        v['canton'] AS canton, v['parroquia'] AS parroquia, v['localidad'] AS localidad,
        $decimal(v['hectarias_totales'], 10, 2) AS hectarias_totales,
        $decimal(v['hectarias_beneficiadas'], 10, 2) AS hectarias_beneficiadas,
        v['cultivo'] AS cultivo, $decimal(v['precio_unitario'], 10, 2) AS precio_unitario,
        $decimal(v['inversion'], 12, 2) AS inversion,
        v['responsable_agencia'] AS responsable_agencia,
        v['cedula_jefe_sucursal'] AS cedula_jefe_sucursal, v['sucursal'] AS sucursal,
        $month_first(v['fecha_retiro']) AS fecha_retiro, $int(v['anio']) AS anio,
        v['observacion'] AS observacion, v['actualizacion'] AS actualizacion, v['rubro'] AS rubro,
        $int(v['quintil']) AS quintil, $decimal(v['score_quintil'], 10, 4) AS score_quintil
    FROM filled
),
export_verdicts AS (
    SELECT id, CASE WHEN NOT well_formed THEN 'malformed' ELSE [
        name FOR name IN ['edad', 'hectarias_totales', 'hectarias_beneficiadas', 'precio_unitario',
            'inversion', 'fecha_retiro', 'anio', 'quintil', 'score_quintil']
        IF v[name] IS NOT NULL AND (to_json(typed) ->> name) IS NULL
    ][1] END AS reject_reason
    FROM filled JOIN typed USING (id)
)
