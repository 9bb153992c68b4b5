WITH $sheets
SELECT id, value['APELLIDOS Y NOMBRES'] AS nombres_apellidos,
    value['CÉDULA DE IDENTIDAD'] AS cedula, value['NÚMERO DE TELÉFONO'] AS telefono,
    value['Género'] AS genero, $int(value['EDAD']) AS edad, value['CANTON'] AS canton,
    value['AGRUPACIÓN'] AS agrupacion, value['RECINTO, COMUNA O SECTOR'] AS recinto,
    value['X'] AS coord_x, value['Y'] AS coord_y,
    $decimal(value['HECTÁREAS BENEFICIADAS'], 10, 2) AS hectareas_beneficiadas,
    value['CULTIVO'] AS cultivo, value['ESTADO'] AS estado, value['COMENTARIO'] AS comentario,
    $decimal(value['CU-HA'], 10, 2) AS cu_ha, $decimal(value['INVERSION'], 12, 2) AS inversion,
    anio, false AS processed
FROM sheets
WHERE feed = 'MECANIZACION' AND class = 'staged'
