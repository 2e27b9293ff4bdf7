WITH run AS (SELECT 'ICAAP' AS programme, 'INTL' AS branch_rates), mart AS MATERIALIZED ({{standard_mart(run)}})
SELECT reporting_level AS level, asset_class, scenario, count(*) AS row_count, sum(rwa) AS rwa, sum(crm) AS crm,
    sum(ead) AS ead, sum(stressed_rwa) AS stressed_rwa, sum(ia) AS ia, sum(ead_npl) AS ead_npl,
    sum(rwa_npl) AS rwa_npl, sum(el) AS el
FROM ({{by_level(mart)}}) GROUP BY 1, 2, 3
