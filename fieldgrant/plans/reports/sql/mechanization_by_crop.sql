SELECT coalesce(nullif(upper(trim(cultivo, ' ')), ''), 'SIN CULTIVO') AS crop, count(*) AS services,
    coalesce(sum(hectareas_beneficiadas), 0) AS hectares, hectares / services AS mean_hectares,
    coalesce(sum(inversion), 0) AS investment, investment / services AS mean_investment
FROM stg_mecanizacion
WHERE processed
GROUP BY crop
