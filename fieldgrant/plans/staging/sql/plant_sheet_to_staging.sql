WITH $sheets,
timed AS (
    SELECT *, regexp_extract(value['FECHA DE ENTREGA'],
        '^([0-9/-]+)(?: ((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d))?$', ['day', 'time']) AS moment
    FROM sheets
)
SELECT id, value['ACTAS'] AS actas, value['ASOCIACIONES'] AS asociaciones,
    value['APELLIDOS'] AS apellidos, value['NOMBRES'] AS nombres,
    value['NOMBRES COMPLETOS'] AS nombres_completos, value['CEDULA'] AS cedula,
    value['TELEFONO'] AS telefono, value['GENERO'] AS genero, $int(value['EDAD']) AS edad,
    value['CANTON'] AS canton, value['PARROQUIA'] AS parroquia,
    value['RECINTO, COMUNA O SECTOR'] AS recinto_comuna_sector,
    $decimal(value['X'], 15, 2) AS coord_x, $decimal(value['Y'], 15, 2) AS coord_y,
    $decimal(value['HECTAREAS'], 10, 2) AS hectareas, $int(value['ENTREGA']) AS entrega,
    value['CULTIVO 1'] AS cultivo_1,
    $month_first(moment.day) + coalesce(nullif(moment.time, ''), '00:00')::TIME AS fecha_entrega,
    value['LUGAR DE ENTREGA'] AS lugar_entrega, value['CONTRATISTA'] AS contratista,
    value['CEDULA2'] AS cedula_contratista, value['OBSERVACION'] AS observacion,
    $decimal(price, 10, 3) AS precio_unitario, anio, value['RUBRO'] AS rubro, false AS processed
FROM (SELECT *, replace(value['PRECIO UNITARIO'], ',', '.') AS price FROM timed)
WHERE feed = 'PLANTAS' AND class = 'staged'
