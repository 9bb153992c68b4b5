WITH $sheets
SELECT id, $day_first(value['FECHA DE ENTREGA']) AS fecha_entrega,
    value['ASOCIACIONES'] AS asociaciones, value['APELLIDOS Y NOMBRES'] AS nombres_apellidos,
    value['CEDULA'] AS cedula, value['TELEFONO'] AS telefono, value['GENERO'] AS genero,
    $int(value['EDAD']) AS edad, value['CANTON'] AS canton, value['PARROQUIA'] AS parroquia,
    value['RECINTO, COMUNA O SECTOR'] AS recinto, value['X'] AS coord_x, value['Y'] AS coord_y,
    $decimal(value['HECTAREAS'], 10, 2) AS hectareas,
    $int(value['FERTILIZANTE NITROGENADO']) AS fertilizante_nitrogenado,
    $int(npk) AS npk_elementos_menores, $int(value['ORGANICO FOLIAR']) AS organico_foliar,
    value['CULTIVO'] AS cultivo, $decimal(value['Precio_Kit'], 10, 2) AS precio_kit,
    value['LUGAR DE ENTREGA'] AS lugar_entrega, value['OBSERVACION'] AS observacion, anio,
    false AS processed
FROM (SELECT *, value['(N-P-K) + ELEMENTOS MENORES'] AS npk FROM sheets)
WHERE feed = 'FERTILIZANTES' AND class = 'staged'
