WITH run AS (SELECT 'ST' AS programme, 'INTL' AS branch_rates), mart AS MATERIALIZED ({{standard_mart(run)}})
SELECT reporting_level AS level, scenario, ['CELL', 'CLASS', 'UNIT', 'TOTAL'][1 + grouping(asset_class, unit)] AS grain,
    asset_class, unit, sum(amount) AS amount, sum(rwa) AS rwa, sum(crm) AS crm, sum(ead) AS ead,
    sum(stressed_rwa) AS stressed_rwa, sum(crm_npl) AS crm_npl, sum(secured) AS secured, sum(clean) AS clean,
    sum(ia) AS ia, sum(ead_npl) AS ead_npl, sum(rwa_npl) AS rwa_npl
FROM ({{by_level(mart)}}) GROUP BY reporting_level, scenario, CUBE (asset_class, unit)
