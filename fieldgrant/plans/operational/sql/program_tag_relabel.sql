WITH $grants
SELECT tipo_beneficio AS old_tag,
    CASE WHEN program IN ('FERTILIZANTES', 'PLANTAS', 'MECANIZACION') THEN program
        ELSE 'SEMILLAS' END AS new_tag,
    count(*) AS grants_before,
    CASE WHEN old_tag = new_tag THEN 0 ELSE count(*) END AS grants_updated,
    (sum(count(*)) OVER (PARTITION BY new_tag))::BIGINT AS grants_after
FROM grants
GROUP BY old_tag, new_tag
