WITH $grants,
scoped AS (
    FROM (VALUES ('SEMILLAS'), ('FERTILIZANTES'), ('BOTH')) AS s (scope)
    LEFT JOIN grants ON is_input AND scope IN (program, 'BOTH')
),
totals AS (
    SELECT scope, count(id) AS grants, count(DISTINCT beneficiario_id) AS recipients,
        sum(monto) AS amount, count(monto) AS priced, min(fecha_entrega) AS first_date,
        max(fecha_entrega) AS last_date, (SELECT sum(monto) FROM grants WHERE is_input) AS whole
    FROM scoped
    GROUP BY scope
),
people AS (SELECT DISTINCT scope, beneficiario_id FROM scoped)
SELECT scope, grants, recipients, amount, $cents(amount, priced) AS mean_amount,
    $cents(100 * amount, whole) AS pct_of_amount, first_date, last_date,
    (SELECT count(DISTINCT direccion_id) FROM people p JOIN beneficiario ON id = beneficiario_id
        WHERE p.scope = totals.scope) AS addresses,
    (SELECT count(DISTINCT asociacion) FROM people p JOIN beneficiario_asociacion
        USING (beneficiario_id) WHERE p.scope = totals.scope) AS organizations
FROM totals
