WITH $strict_verdicts
SELECT id, len(errors) = 0 AS es_valido, errors FROM strict_verdicts
