WITH segmented AS ({{reverse_slices}})
SELECT row_id, scenario, segment, crm, ead, stressed_rwa, crm_npl, secured, clean, ia, ead_npl, rwa_npl
FROM ({{loans_by_segment(segmented)}}) JOIN segmented USING (row_id)
