-- fertilizer_export: the typed rows that the older fertilizer export stages.
$records,
filled AS (
    SELECT id, map_from_entries(
        [e FOR e IN map_entries(cell) IF e.value NOT IN ('', 'nan', 'NaN', 'None')]) AS v
    FROM records
    WHERE feed = 'FERTILIZANTES_CSV' AND well_formed
),
fertilizer_export AS (
    SELECT id, v['acta'] AS numero_acta, v['organizacion'] AS organizacion,
        v['nombres_apellidos'] AS nombres_apellidos, v['cedula'] AS cedula, v['telefono'] AS telefono,
        v['genero'] AS genero, $int(v['edad']) AS edad, v['coordenada_x'] AS coordenada_x,
        v['coordenada_y'] AS coordenada_y, v['canton'] AS canton, v['parroquia'] AS parroquia,
        v['localidad'] AS localidad, $decimal(v['hactarias'], 10, 2) AS hectarias_totales,
        hectarias_totales AS hectarias_beneficiadas, v['tipo_cultivo'] AS tipo_cultivo,
        $int(v['numero_kits_entregados']) AS cantidad_sacos,
        $decimal(v['precio_kit'], 10, 2) AS precio_unitario, precio_unitario AS costo_total,
        v['responsable'] AS responsable_agencia, v['cedula_responsable'] AS cedula_jefe_sucursal,
        v['lugar_entrega'] AS sucursal, $month_first(v['fecha_entrega']) AS fecha_entrega,
        year(fecha_entrega)::INT AS anio, v['observacion'] AS observacion, v['rubro'] AS rubro
    FROM filled
    WHERE (edad IS NULL) = (v['edad'] IS NULL)
        AND (hectarias_totales IS NULL) = (v['hactarias'] IS NULL)
        AND (cantidad_sacos IS NULL) = (v['numero_kits_entregados'] IS NULL)
        AND (precio_unitario IS NULL) = (v['precio_kit'] IS NULL)
        AND (fecha_entrega IS NULL) = (v['fecha_entrega'] IS NULL)
)
