WITH run AS (SELECT 'ST' AS programme, 'BRANCH' AS branch_rates)
SELECT source, row_id, slot, scenario, segment,
    crm, ead, stressed_rwa, crm_npl, secured, clean, ia, ead_npl, rwa_npl, el
FROM ({{standard_mart(run)}}) WHERE unit = 'BRANCH'
