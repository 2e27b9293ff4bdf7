SELECT *, 'SYSTEM' AS source, 0 AS slot, NULL::VARCHAR AS issuing_bank_id, NULL::DATE AS maturity FROM ({{june_slices}})
