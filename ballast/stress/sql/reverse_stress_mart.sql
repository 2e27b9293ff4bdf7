WITH run AS (SELECT 'RST' AS programme)
SELECT source, row_id, slot, scenario, segment,
    crm, ead, stressed_rwa, crm_npl, secured, clean, ia, ead_npl, rwa_npl, el
FROM ({{reverse_mart(run)}})
