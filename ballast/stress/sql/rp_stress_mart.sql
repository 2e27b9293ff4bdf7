WITH run AS (SELECT 'RP' AS programme), mart AS MATERIALIZED ({{reverse_mart(run)}})
SELECT reporting_level AS level, segment, asset_class, scenario, count(*) AS row_count, sum(rwa) AS rwa,
    sum(crm) AS crm, sum(ead) AS ead, sum(stressed_rwa) AS stressed_rwa, sum(secured) AS secured,
    sum(clean) AS clean, sum(ia) AS ia, sum(ead_npl) AS ead_npl, sum(rwa_npl) AS rwa_npl
FROM ({{by_level(mart)}}) GROUP BY 1, 2, 3, 4
