WITH run AS (SELECT 'RST' AS programme), mart AS MATERIALIZED ({{reverse_mart(run)}})
SELECT reporting_level AS level, scenario,
    ['CELL', 'CLASS', 'SEGMENT', 'TOTAL'][1 + grouping(asset_class, segment)] AS grain,
    asset_class, segment, sum(amount) AS amount, sum(rwa) AS rwa,
    sum(if(segment <> 'DERIVATIVE' AND portfolio LIKE 'B%', amount * ccf / 100, amount)) AS actual_ead,
    sum(crm) AS crm, sum(ead) AS ead,
    sum(stressed_rwa) AS stressed_rwa, sum(crm_npl) AS crm_npl, sum(secured) AS secured, sum(clean) AS clean,
    sum(ia) AS ia, sum(ead_npl) AS ead_npl, sum(rwa_npl) AS rwa_npl, sum(el) AS el
FROM ({{by_level(mart)}}) GROUP BY reporting_level, scenario, CUBE (asset_class, segment)
