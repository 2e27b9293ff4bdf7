-- Segmented fact rows under each scenario, with the measures of their segment.
WITH measures AS (
    FROM ({{flat_and_cash($rows)}})
    UNION ALL BY NAME FROM ({{downgraded_banks($rows)}})
    UNION ALL BY NAME FROM ({{shocked_mortgages($rows)}})
    UNION ALL BY NAME FROM ({{shocked_derivatives($rows)}})
    UNION ALL BY NAME FROM ({{loans_by_unit($rows)}})
    UNION ALL BY NAME FROM ({{loans_by_segment($rows)}})
)
SELECT f.*, crm, ead, stressed_rwa, crm_npl, secured, clean, ia, ead_npl, rwa_npl, el, stressed_rw
FROM (FROM $rows CROSS JOIN ({{scenario_names}})) f LEFT JOIN measures USING (source, row_id, slot, scenario)
