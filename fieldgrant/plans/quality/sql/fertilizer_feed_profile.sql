SELECT count(*) AS total, count(*) FILTER (cedula <> 'None') AS rows_with_id,
    count(DISTINCT cedula) FILTER (cedula <> 'None') AS distinct_ids,
    count(DISTINCT nombres_apellidos) FILTER (cedula <> 'None') AS distinct_names,
    count(DISTINCT (coalesce(canton, ''), coalesce(parroquia, ''), coalesce(recinto, ''))) AS places,
    count(DISTINCT canton) AS cantons, count(DISTINCT parroquia) AS parishes,
    count(DISTINCT recinto) AS hamlets, count(DISTINCT asociaciones) AS associations,
    count(DISTINCT precio_kit) AS prices,
    avg(fertilizante_nitrogenado) AS mean_nitrogen, max(fertilizante_nitrogenado) AS max_nitrogen,
    avg(npk_elementos_menores) AS mean_npk, max(npk_elementos_menores) AS max_npk,
    avg(organico_foliar) AS mean_foliar, max(organico_foliar) AS max_foliar,
    avg(precio_kit) AS mean_price, min(precio_kit) AS min_price, max(precio_kit) AS max_price
FROM stg_fertilizante
