WITH shifted AS (
    SELECT * EXCLUDE (P, B), P['FI.LGD'] AS lgd,
        (portfolio IN ('IV', 'V') AND unit <> 'CONSOL' AND scenario <> 'base') IS TRUE AS moves,
        trunc(notch + B['FI.NOTCH'] + CASE WHEN moves THEN P['FI.NOTCH'] ELSE 0 END) AS uncapped,
        CASE WHEN portfolio IN ('IV', 'V') THEN 1 ELSE ccf / 100 END AS j
    FROM ({{with_scenarios($rows)}}) WHERE segment = 'BANK'
), capped AS (
    SELECT * REPLACE (
        CASE WHEN uncapped IS NOT NULL THEN least(uncapped, (SELECT max(notch) FROM master_scale))::INT END AS notch
    ) FROM shifted
)
SELECT source, row_id, slot, scenario, notch,
    CASE WHEN moves THEN greatest(rw, CASE WHEN short_term THEN rw_short ELSE rw_long END) ELSE rw END AS stressed_rw,
    amount AS crm, amount * k AS ead, amount * stressed_rw / 100 * j AS stressed_rwa, amount * pd * lgd * j AS el
FROM capped LEFT JOIN master_scale USING (notch)
