WITH june AS ({{june_slices}})
SELECT 'SYSTEM' AS source, row_id, entity, source_app, portfolio, rw, amount, rwa, deleted, rule_id AS adjustment
FROM ({{rule_outcomes(june)}})
UNION ALL {{rule_inserts}}
