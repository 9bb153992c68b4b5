SELECT bare AS cedula, id AS first_id,
    coalesce($text(nombres_apellidos), 'NO_ESPECIFICADO') AS nombres_completos,
    $text(telefono) AS telefono, $text(genero) AS genero, $text(canton) AS canton,
    count(*) OVER (PARTITION BY bare) AS deliveries
FROM (SELECT *, $text(cedula) AS bare FROM stg_semilla)
WHERE NOT processed AND bare IS NOT NULL AND bare NOT IN (SELECT cedula FROM beneficiario)
QUALIFY id = min(id) OVER (PARTITION BY bare)
