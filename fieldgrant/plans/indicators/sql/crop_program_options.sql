WITH $staples
SELECT DISTINCT crop, program
FROM staples
WHERE program IN ('SEMILLAS', 'FERTILIZANTES', 'PLANTAS', 'MECANIZACION')
