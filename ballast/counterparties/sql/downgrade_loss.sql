WITH external AS MATERIALIZED (
    FROM ({{bank_counterparties}}) WHERE NOT eliminated AND NOT placeholder
), scenarios AS (
    SELECT row_id, 'current' AS scenario, notch FROM external
    UNION ALL
    SELECT row_id, 'shift', CASE WHEN notch IS NOT NULL THEN least(notch + 3, (SELECT max(notch) FROM master_scale)) END
    FROM external
    UNION ALL SELECT row_id, 'floor', greatest(coalesce(notch, 11), 11) FROM external
)
SELECT row_id, scenario, notch, amount * k * pd * 0.45 AS el,
    CASE
        WHEN scenario = 'current' THEN rwa
        WHEN notch IS NULL THEN amount * k * rw / 100
        ELSE amount * k * rw_long / 100
    END AS stressed_rwa
FROM scenarios
JOIN (SELECT *, CASE WHEN regexp_full_match(portfolio, 'B[1-8]|B9[a-c]') THEN ccf / 100 ELSE 1 END AS k FROM exposures)
    USING (row_id)
LEFT JOIN master_scale USING (notch)
