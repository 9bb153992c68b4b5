WITH judged AS (FROM stg_semilla), $lenient_verdicts
SELECT id, cedula_corregida, len(errors) = 0 AS es_valido, errors FROM lenient_verdicts
