WITH $sheets
SELECT id, value['ACTAS'] AS numero_acta, value['ASOCIACIONES'] AS organizacion,
    value['NOMBRES COMPLETOS'] AS nombres_apellidos, value['CEDULA'] AS cedula,
    value['TELEFONO'] AS telefono, value['GENERO'] AS genero, $int(value['EDAD']) AS edad,
    value['CANTON'] AS canton, value['PARROQUIA'] AS parroquia,
    value['RECINTO, COMUNA O SECTOR'] AS localidad,
    value['X'] AS coordenada_x, value['Y'] AS coordenada_y,
    $decimal(value['HECTAREAS'], 10, 2) AS hectarias_beneficiadas,
    $int(value['ENTREGA']) AS entrega, value['VARIEDAD'] AS variedad, value['CULTIVO 1'] AS cultivo,
    $month_first(value['FECHA DE ENTREGA']) AS fecha_entrega,
    value['LUGAR DE ENTREGA'] AS lugar_entrega,
    value['RESPONSABLE DE AGENCIA'] AS responsable_agencia, value['CEDULA2'] AS cedula_responsable,
    $decimal(value['PRECIO UNITARIO'], 10, 2) AS precio_unitario,
    value['OBSERVACION'] AS observacion, anio, false AS processed
FROM sheets
WHERE feed = 'SEMILLAS' AND class = 'staged'
