-- grants: beneficio with short names, and with each grant's program.
grants AS (
    SELECT *, upper(tipo_beneficio) AS program, hectareas_beneficiadas AS area,
        upper(tipo_beneficio) IN ('SEMILLAS', 'FERTILIZANTES') AS is_input
    FROM beneficio
)
