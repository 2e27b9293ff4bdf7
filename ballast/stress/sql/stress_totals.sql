WITH run AS (SELECT 'ST' AS programme, 'INTL' AS branch_rates), mart AS MATERIALIZED ({{standard_mart(run)}})
SELECT reporting_level AS level, scenario,
    sum(list_sum([stressed_rwa, rwa_npl])) FILTER (segment = 'MORTGAGE') AS mortgage_rwa,
    sum(ead) FILTER (segment = 'MORTGAGE') AS mortgage_ead,
    sum(ia) FILTER (segment = 'MORTGAGE') AS mortgage_ia,
    sum(secured) AS secured, sum(clean) AS clean,
    sum(list_sum([crm, crm_npl])) FILTER (segment = 'DERIVATIVE') AS derivative_amount
FROM ({{by_level(mart)}}) GROUP BY 1, 2
