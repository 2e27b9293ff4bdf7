WITH segmented AS ({{standard_slices}})
SELECT row_id, scenario, unit, crm, ead, stressed_rwa, crm_npl, secured, clean, ia, ead_npl, rwa_npl
FROM ({{loans_by_unit(segmented)}}) JOIN segmented USING (row_id)
