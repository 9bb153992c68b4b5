-- sheets: the four sheets' records with `value`, a map without the empty cells, and their class.
$records,
sheet_values AS (
    SELECT *, map_from_entries([
        (e.key, CASE WHEN feed = 'SEMILLAS' THEN e.value ELSE $trim(e.value) END)
        FOR e IN map_entries(cell)
        IF $trim(e.value) NOT IN ('', 'nan', 'NaN', 'None')
            AND NOT (feed IN ('PLANTAS', 'MECANIZACION') AND $trim(e.value) LIKE '=%')
    ]) AS value
    FROM records
    WHERE feed IN ('SEMILLAS', 'FERTILIZANTES', 'PLANTAS', 'MECANIZACION')
),
sheets AS MATERIALIZED (
    SELECT *,
        CASE WHEN feed IN ('FERTILIZANTES', 'MECANIZACION') AND NOT map_contains(cell, 'AÑO')
            THEN 2024 ELSE $int(value['AÑO']) END AS anio,
        CASE
            WHEN NOT well_formed THEN 'malformed'
            WHEN is_blank THEN 'blank'
            WHEN feed = 'SEMILLAS' AND value['FECHA DE ENTREGA'] IS NOT NULL
                AND $month_first(value['FECHA DE ENTREGA']) IS NULL THEN 'rejected'
            WHEN feed IN ('FERTILIZANTES', 'MECANIZACION')
                AND (value['APELLIDOS Y NOMBRES'] IS NULL OR anio IS NULL) THEN 'rejected'
            ELSE 'staged'
        END AS class
    FROM sheet_values
)
